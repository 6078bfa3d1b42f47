"""Models trained on the action log before a cutoff and evaluated on the actions after it."""
