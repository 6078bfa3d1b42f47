"""Action log mining: graph algorithms, frequent patterns and near-duplicate sessions."""
