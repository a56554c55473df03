"""Claims selected for manual review: likely resubmissions and the audit sample."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lossbook.operators.ordered import with_previous
from lossbook.operators.sampling import stratified_sample


def resubmitted_claims(
    claims: DataFrame, max_gap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Find claims repeating a customer, type and amount under another id within ``max_gap``."""
    keys = ["customer_id", "claim_type", "claim_amount"]
    order_by = ["claim_date", "claim_id"]
    candidates = claims.filter(col("claim_amount") > 0).dropna(subset=keys + order_by)
    return (
        with_previous(candidates, keys, order_by)
        .filter(col("claim_id") != col("previous.claim_id"))
        .filter(col("claim_date") - col("previous.claim_date") <= lit(max_gap))
        .select(
            "claim_id",
            *keys,
            "claim_date",
            col("previous.claim_id").alias("previous_claim_id"),
            col("previous.claim_date").alias("previous_claim_date"),
        )
    )


def audit_sample(
    claims: DataFrame, sampling_interval: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted stratified sample covering every type and status pair."""
    return stratified_sample(claims, ["claim_type", "status"], sampling_interval, seed)
