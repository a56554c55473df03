"""Predict next year's claim count per customer using credibility theory.

Each customer is assumed to have an individual claim rate that varies around their tier's rate. The
estimate blends the tier rate with the customer's claim history, giving longer histories more
credibility. All prior claims contribute, with weights that decay exponentially with age.

Fleet and group accounts are outliers in any tier, and have enough claims to reveal changes in their
own rate. As an account's claim count grows, it is shrunk less towards the tier rate, contributes
less to that rate, and gives more weight to recent claims. The ``ordinariness`` weight controls all
three effects smoothly.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    percentile,
    try_divide,
    when,
)

from lossbook.operators.reshape import named
from lossbook.plans.fact import prepare_claims
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import materialize

# Half-life of a claim's weight in years, for regular (long) and very large (short) accounts.
HALF_LIVES = {"long": 4.0, "short": 0.5}
# Weighted claim count at which an account's ``ordinariness`` weight is 0.5.
FLEET_SCALE = 25.0
# Prior exposure, in customer-years, that shrinks each tier's rate towards the overall rate.
PRIOR_YEARS = 100.0
# Minimum between-customer variance, so that a long claim history always affects the estimate.
MIN_RATE_VARIANCE = 0.05
MIN_EXPOSURE_YEARS = 1 / 12
# Fraction of claims that may predate complete record keeping. These claims are still counted, but
# they do not extend the claim-free exposure of other customers.
STRAY_SHARE = 0.005


def expected_claims(
    claims_df: DataFrame,
    conformed_customers_df: DataFrame,
    year: int,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Return predicted and actual claim counts in ``year`` for customers registered before it."""
    history_df = materialize(
        _build_customer_history(claims_df, conformed_customers_df, year, rules)
    )
    tier_rate = _tier_rate(history_df)
    weight = col("ordinariness")
    observed = col("record")
    baseline = tier_rate * col("years")

    # Attribute variance in excess of Poisson noise to differences between customer rates.
    excess_variance = F.sum(weight * ((observed - baseline) ** 2 - col("chance")))
    (variance,) = history_df.agg(
        try_divide(excess_variance, F.sum(weight * baseline**2))
    ).first()
    shape = weight / max(variance or 0.0, MIN_RATE_VARIANCE)
    expected = tier_rate * (shape + observed) / (shape + baseline)
    return history_df.select(
        "customer_id",
        "prior_claims",
        "actual_claims",
        expected.alias("expected_claims"),
    )


def _build_customer_history(
    claims_df: DataFrame,
    conformed_customers_df: DataFrame,
    year: int,
    rules: BusinessRules,
) -> DataFrame:
    """Return each customer's tier (null if invalid), claim counts and time-weighted history.

    ``record`` is the weighted claim count and ``years`` is the weighted exposure.
    """
    cutoff = lit(date(year, 1, 1))

    def years_since(date_col: str) -> Column:
        return datediff(cutoff, date_col) / 365.25

    prepared_df = prepare_claims(claims_df)
    age = when(col("claim_date") < cutoff, years_since("claim_date"))
    agg_exprs = {
        "prior_claims": count(age),
        "actual_claims": count_if(F.year("claim_date") == year),
        "chance": F.sum(0.25 ** (age / HALF_LIVES["long"])),
        **{
            name: F.sum(0.5 ** (age / half_life))
            for name, half_life in HALF_LIVES.items()
        },
    }
    age_counts_df = prepared_df.groupBy(age.alias("age")).count()
    history_years = age_counts_df.agg(
        percentile("age", 1 - STRAY_SHARE, col("count"))
    ).scalar()
    observed_years = least(years_since("registration_date"), history_years)

    def exposure(half_life: float) -> Column:
        years = greatest("observed", lit(MIN_EXPOSURE_YEARS))
        return half_life / math.log(2) * (1 - 0.5 ** (years / half_life))

    blend_weight = 1 / (1 + (col("long") / FLEET_SCALE) ** 4)

    def blend(long_term: Column, short_term: Column) -> Column:
        return blend_weight * long_term + (1 - blend_weight) * short_term

    return (
        conformed_customers_df.filter(col("registration_date") < cutoff)
        .withColumn("observed", observed_years)
        .join(
            prepared_df.groupBy("customer_id").agg(*named(agg_exprs)),
            "customer_id",
            "left",
        )
        .fillna(0, list(agg_exprs))
        .select(
            "customer_id",
            when(col("tier").isin(*rules.customer_tiers), col("tier")).alias("tier"),
            "prior_claims",
            "actual_claims",
            "chance",
            blend_weight.alias("ordinariness"),
            blend(*map(col, HALF_LIVES)).alias("record"),
            blend(*map(exposure, HALF_LIVES.values())).alias("years"),
        )
    )


def _tier_rate(history_df: DataFrame) -> Column:
    """Return the annual claim rate per customer for each row's tier."""
    sum_exprs = [F.sum(col("ordinariness") * col(name)) for name in ("record", "years")]
    tier_totals = history_df.groupBy("tier").agg(*sum_exprs).collect()
    total_years = sum(years for _, _, years in tier_totals)
    overall_rate = (
        sum(claims for _, claims, _ in tier_totals) / total_years
        if tier_totals
        else 0.0
    )
    rates = [
        when(
            col("tier") == tier,
            (claims + PRIOR_YEARS * overall_rate) / (years + PRIOR_YEARS),
        )
        for tier, claims, years in tier_totals
    ]
    return coalesce(*rates, lit(overall_rate))
