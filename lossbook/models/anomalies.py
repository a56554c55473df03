"""Anomaly scoring to prioritize claims for fraud review.

The score is the sum of four signals on a common negative log-likelihood scale. The method is
unsupervised, and each score can be broken down by signal.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    log,
    nullif,
    sqrt,
    var_pop,
    when,
)

from lossbook.functions.dates import month_number
from lossbook.functions.ratios import sum_or_zero
from lossbook.operators.intervals import merge_intervals
from lossbook.operators.joins import lookup
from lossbook.operators.reshape import named
from lossbook.plans.fact import MATCHED, join_customers, prepare_claims
from lossbook.plans.products import join_effective_versions, get_product_versions
from lossbook.runtime.scratch import materialize

# Pseudo-counts that shrink small groups towards broader ones: a country towards its claim type,
# and a customer towards their peer group.
PEER_PRIOR_CLAIMS = 20
CUSTOMER_PRIOR_CLAIMS = 3
# Expected months between claims for a customer with no claim history.
PRIOR_MONTHS_PER_CLAIM = 24
# Squared coefficient of variation of monthly volume due to seasonality and storms alone.
MONTHLY_VARIATION = 0.25
NEW_CUSTOMER_DAYS = 180

_CLAIM_COLUMNS = (
    "claim_id",
    "customer_id",
    "claim_date",
    "claim_type",
    "claim_country",
    "claim_amount",
)


def score_claims(
    claims_df: DataFrame, conformed_customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return every claim row with four signals, their sum ``anomaly_score``, and ``main_signal``.

    * ``peer_amount``: the amount is high for its claim type and country.
    * ``own_amount``: the amount is high given the peer deviations of the customer's other claims.
    * ``burst``: the customer's claim frequency is much higher in this month than in others.
    * ``circumstances``: rare risk flags, such as a loss abroad, no coverage, or a new customer.
    """
    deviations_df = _add_peer_deviation(prepare_claims(claims_df))
    deviations_df = deviations_df.withColumn(
        "month", coalesce(month_number("claim_date"), lit(-1))
    )
    activity_df = join_customers(
        _aggregate_customer_activity(deviations_df),
        conformed_customers_df,
        grouped=True,
    )
    enriched_df = lookup(deviations_df, activity_df, ["customer_id", "month"])
    enriched_df = join_effective_versions(
        enriched_df, _get_coverage_periods(products_df)
    )

    signals = {
        "peer_amount": _upper_tail_score(col("deviation")),
        "own_amount": _own_amount_score(),
        "burst": _burst_score(),
    }
    flags = {name: flag.eqNullSafe(True) for name, flag in _risk_flags().items()}
    signals_df = materialize(
        enriched_df.select(*_CLAIM_COLUMNS, *named(signals), *named(flags))
    )
    flag_rates = signals_df.agg(*[avg(col(name).cast("int")) for name in flags]).first()
    rarity_score = sum(
        when(col(name), -log(lit(rate or 1.0))).otherwise(0.0)
        for name, rate in zip(flags, flag_rates)
    )

    signal_names = [*signals, "circumstances"]
    max_score = greatest(*signal_names)
    main_signal = coalesce(
        *[when((max_score > 0) & (col(n) == max_score), n) for n in signal_names]
    )
    return signals_df.select(
        *_CLAIM_COLUMNS, *signals, rarity_score.alias("circumstances")
    ).withColumns(
        {"anomaly_score": sum(map(col, signal_names)), "main_signal": main_signal}
    )


def _add_peer_deviation(claims_df: DataFrame) -> DataFrame:
    """Add ``deviation``, the log amount's z-score within its peer group, for positive amounts."""
    keys = ["claim_type", "claim_country"]
    log_amount = log("claim_amount")
    groups = claims_df.filter(col("claim_amount") > 0).groupBy(keys)
    moments_df = groups.agg(
        F.count("*").alias("n"),
        avg(log_amount).alias("mean"),
        var_pop(log_amount).alias("var"),
    )

    def shrink(count: Column, estimate: Column, prior: Column) -> Column:
        return (count * estimate + PEER_PRIOR_CLAIMS * prior) / (
            count + PEER_PRIOR_CLAIMS
        )

    type_window = Window.partitionBy("claim_type")
    n = col("n")
    type_n = F.sum(n).over(type_window)
    type_mean = F.sum(n * col("mean")).over(type_window) / type_n
    type_var = F.sum(n * col("var")).over(type_window) / type_n
    peer_stats_df = moments_df.select(
        *keys,
        shrink(n, col("mean"), type_mean).alias("peer_mean"),
        shrink(n, col("var"), shrink(type_n, type_var, lit(1.0))).alias("peer_var"),
    )
    joined_df = lookup(
        claims_df, materialize(peer_stats_df), keys, null_safe=True, few_keys=True
    )
    return joined_df.withColumn(
        "deviation", (log_amount - col("peer_mean")) / sqrt("peer_var")
    )


def _aggregate_customer_activity(claims_df: DataFrame) -> DataFrame:
    """Count claims by customer and month, and add each customer's totals across all months."""
    monthly_df = (
        claims_df.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", "month")
        .agg(
            F.count("claim_date").alias("month_claims"),
            F.count("deviation").alias("amounts"),
            sum_or_zero("deviation").alias("deviations"),
        )
    )
    customer_window = Window.partitionBy("customer_id")
    known_month = nullif("month", lit(-1))
    return monthly_df.withColumns(
        {
            "all_claims": F.sum("month_claims").over(customer_window),
            "amounts": F.sum("amounts").over(customer_window),
            "deviations": F.sum("deviations").over(customer_window),
            "other_months": F.max(known_month).over(customer_window)
            - F.min(known_month).over(customer_window),
        }
    )


def _get_coverage_periods(products_df: DataFrame) -> DataFrame:
    """Merge product versions into disjoint coverage periods, so a claim matches at most one."""
    start_col = "product_effective_date"
    end_col = "product_end_date"
    versions_df = get_product_versions(products_df).withColumn(
        end_col, coalesce(end_col, lit(date.max))
    )
    valid_df = versions_df.filter(col(start_col) <= col(end_col))
    return merge_intervals(
        valid_df, "claim_type", start_col, end_col, gap=timedelta(days=1)
    )


def _upper_tail_score(deviation: Column) -> Column:
    excess = greatest(deviation, lit(0.0))
    return excess * excess / 2


def _own_amount_score() -> Column:
    other_count = col("amounts") - 1
    baseline = (col("deviations") - col("deviation")) / (
        other_count + CUSTOMER_PRIOR_CLAIMS
    )
    credibility = other_count / (other_count + CUSTOMER_PRIOR_CLAIMS)
    return when(
        other_count > 0, credibility * _upper_tail_score(col("deviation") - baseline)
    ).otherwise(0.0)


def _burst_score() -> Column:
    """Return half the Poisson deviance of the month's other claims, damped for large accounts."""
    observed = col("month_claims") - 1
    other_month_claims = col("all_claims") - col("month_claims")
    expected = (other_month_claims + 1) / (col("other_months") + PRIOR_MONTHS_PER_CLAIM)
    deviance = observed * log(observed / expected) - (observed - expected)
    return when(
        observed > expected, deviance / (1 + MONTHLY_VARIATION * expected)
    ).otherwise(0.0)


def _risk_flags() -> dict[str, Column]:
    tenure = datediff("claim_date", "registration_date")
    return {
        "abroad": col("claim_country") != col("customer_country"),
        "before_registration": tenure < 0,
        "new_customer": tenure.between(0, NEW_CUSTOMER_DAYS - 1),
        "unknown_customer": ~col("customer_match_status").eqNullSafe(MATCHED),
        "not_covered": col("product_effective_date").isNull(),
        "not_positive": col("claim_amount") <= 0,
    }
