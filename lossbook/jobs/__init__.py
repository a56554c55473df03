"""Batch jobs that read source data from the given paths and publish their outputs."""
