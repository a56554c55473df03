"""Source data profiling: value distributions, key integrity, and join coverage and fan-out."""
