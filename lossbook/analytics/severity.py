"""Exact statistics of claim amounts: percentiles, outliers and the large-loss cap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from lossbook.functions.money import from_cents, rounded_cents, to_cents
from lossbook.operators.joins import lookup
from lossbook.operators.selection import find_min_amount_where, reaches_percentile
from lossbook.plans.fact import claims_with_versions
from lossbook.runtime.scratch import materialize


def amount_percentiles(claims: DataFrame, products: DataFrame) -> DataFrame:
    """Compute p50, p90, p99 and the mean amount at or above p99 per product and risk category."""
    keys = ["product_code", "risk_category"]
    targets = {f"p{percent}": reaches_percentile(percent) for percent in (50, 90, 99)}
    fact = claims_with_versions(claims, products)
    percentiles = find_min_amount_where(fact, keys, "claim_amount", targets)
    tail_amount = from_cents(col("group_cents") - col("cents_below"))
    return percentiles.groupBy(keys).agg(
        F.max("group_rows").alias("amount_count"),
        *[_value_at_target(target, col("amount")).alias(target) for target in targets],
        F.max("group_max").alias("max_amount"),
        _value_at_target(
            "p99", tail_amount / (col("group_rows") - col("rows_below"))
        ).alias("tail_mean"),
    )


def amount_outliers(claims: DataFrame, min_group_size: int = 20) -> DataFrame:
    """Find claims whose amount exceeds Q3 + 3 * IQR for their type and country."""
    keys = ["claim_type", "country"]
    positive = claims.filter(col("claim_amount") > 0).select(
        "claim_id", *keys, "claim_amount"
    )
    targets = {"q1": reaches_percentile(25), "q3": reaches_percentile(75)}
    fences = materialize(
        find_min_amount_where(positive, keys, "claim_amount", targets)
        .groupBy(keys)
        .agg(
            F.max("group_rows").alias("peer_rows"),
            *[
                _value_at_target(target, col("amount")).alias(target)
                for target in targets
            ],
        )
        .filter(col("peer_rows") >= min_group_size)
        .withColumn("upper_fence", col("q3") + 3 * (col("q3") - col("q1")))
        .withColumn("fence_cents", rounded_cents("upper_fence"))
    )
    is_outlier = rounded_cents("claim_amount") > col("fence_cents")
    outliers = lookup(
        positive, fences, keys, "inner", where=is_outlier, null_safe=True, few_keys=True
    )
    return outliers.drop("fence_cents")


def loss_caps(claims: DataFrame, retained_share: float = 0.95) -> DataFrame:
    """Compute the per-claim cap that retains ``retained_share`` of losses for each type and year.

    The capped sum is linear in the cap between adjacent amounts. Find the smallest amount that
    retains enough when used as the cap, then solve for the exact cap in the interval below it.
    """
    keys = ["claim_type", "claim_year"]
    losses = claims.filter(col("claim_amount") > 0).withColumn(
        "claim_year", year("claim_date")
    )
    count = col("group_rows")
    retained = col("group_cents") * retained_share
    capped_sum = col("cents_through") + to_cents("amount") * (
        count - col("rows_through")
    )
    bounds = find_min_amount_where(
        losses, keys, "claim_amount", {"cap": capped_sum >= retained}
    )
    return bounds.select(
        *keys,
        count.alias("claim_rows"),
        from_cents("group_cents").alias("total_claim_amount"),
        from_cents((retained - col("cents_below")) / (count - col("rows_below"))).alias(
            "cap"
        ),
    )


def _value_at_target(target: str, value: Column) -> Column:
    return F.max(when(col("target") == target, value))
