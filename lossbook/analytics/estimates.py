"""Approximate aggregations that shuffle compact sketches instead of claim rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    try_divide,
    xxhash64,
)

from lossbook.functions.dates import month_label, month_number
from lossbook.plans.fact import claims_with_customers, reported_tier
from lossbook.rules import DEFAULT_RULES, BusinessRules

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Hash buckets per potential heavy hitter. At most one bucket in this many needs a recount.
BUCKETS_PER_HEAVY_ACCOUNT = 32


def claimants_by_tier_and_country(
    claims: DataFrame, customers: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Count claims and estimate distinct claimants per customer tier and country of loss."""
    return (
        claims_with_customers(claims, customers)
        .groupBy(reported_tier(rules).alias("customer_tier"), "claim_country")
        .agg(
            F.count("*").alias("claim_rows"),
            hll_sketch_estimate(_claimant_sketch()).alias("approx_customers"),
        )
    )


def monthly_claimant_sketches(claims: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size HyperLogLog sketch of claimants per claim type and month."""
    return (
        claims.dropna(subset=["customer_id", "claim_date"])
        .groupBy("claim_type", month_number("claim_date").alias("month"))
        .agg(F.count("*").alias("claim_rows"), _claimant_sketch().alias("claimants"))
    )


def rolling_claimants(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and rolling 12-month distinct claimants using only the monthly sketches."""
    window_12m = Window.partitionBy("claim_type").orderBy("month").rangeBetween(-11, 0)
    rolling_sketch = hll_union_agg("claimants").over(window_12m)
    return sketches.select(
        "claim_type",
        month_label("month").alias("claim_month"),
        "claim_rows",
        hll_sketch_estimate("claimants").alias("month_claimants"),
        hll_sketch_estimate(rolling_sketch).alias("rolling_12m_claimants"),
    )


def amount_quantiles(
    claims: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate claim amount percentiles per type and country, with one row per percentile."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        claims.filter(col("claim_amount").isNotNull())
        .groupBy("claim_type", "country")
        .agg(
            F.count("*").alias("amount_count"),
            percentile_approx("claim_amount", fractions, QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select("*", explode(map_from_arrays(lit(list(percentiles)), "amounts")))
        .withColumnsRenamed({"key": "percentile", "value": "amount"})
        .select("claim_type", "country", "percentile", "amount_count", "amount")
    )


def heavy_claimants(claims: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the accounts with at least ``min_share`` of all claims that have a customer id.

    The first scan counts claims in a fixed number of hash buckets. A bucket's count is an upper
    bound for each account in it, so the second scan only counts accounts in the few heavy buckets.
    There are no false negatives, and the counts are exact.
    """
    max_heavy = math.ceil(1 / min_share)
    bucket = pmod(xxhash64("customer_id"), max_heavy * BUCKETS_PER_HEAVY_ACCOUNT)
    bucketed = claims.filter(col("customer_id").isNotNull()).withColumn(
        "bucket", bucket
    )
    counts = dict(
        bucketed.rollup("bucket").count().orderBy(desc("count")).take(max_heavy + 1)
    )
    total = counts.pop(None, 0)
    heavy_buckets = [
        bucket_id for bucket_id, count in counts.items() if count / total >= min_share
    ]
    return (
        bucketed.filter(col("bucket").isin(heavy_buckets))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("approx_rows"),
            lit(total).cast("bigint").alias("total_rows"),
        )
        .filter(try_divide("approx_rows", "total_rows") >= min_share)
    )


def _claimant_sketch() -> Column:
    return hll_sketch_agg("customer_id", SKETCH_PRECISION)
