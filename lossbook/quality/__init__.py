"""Data quality checks, profiles, and the quality gate enforced before publishing the marts."""
