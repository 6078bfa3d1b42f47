"""Structured Streaming jobs. Each takes streams and a ``StreamRun`` and returns its stored output."""
