"""Analyses beyond the marts: trends, claimants, severity, reserving and claims to review."""
