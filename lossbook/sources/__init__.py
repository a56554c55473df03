"""Source table readers, and storage for output and intermediate tables."""
