"""Statistical models for claims and customers.

Training rows are pre-aggregated into weighted cells before iterative fitting, and fitted models are
applied as column expressions. Each model therefore scans the large tables a fixed number of times.
"""
