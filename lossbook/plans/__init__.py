"""Logical model: conformed customers, effective-dated product versions and the claim fact table."""
