"""Incremental table updates from the feeds, writing only changed data.

All jobs are idempotent and can be rerun after an interrupted or completed run.
"""
