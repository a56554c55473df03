"""Daily and monthly time series.

Claims are first aggregated by day or month. Every window runs over those aggregates, so its size is
bounded by the date range regardless of claim volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    floor,
    lag,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from lossbook.functions.dates import month_label, month_number
from lossbook.functions.money import from_cents, money_sum, to_cents
from lossbook.functions.ratios import sum_or_zero
from lossbook.operators.joins import join_on, lookup
from lossbook.operators.reshape import union_all
from lossbook.plans.fact import claims_with_versions
from lossbook.plans.feeds import build_daily_states
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import materialize


def monthly_series(claims: DataFrame) -> DataFrame:
    """Build a gap-free monthly series per type, with year-over-year change and 12-month totals."""
    observed = materialize(
        claims.filter(col("claim_date").isNotNull())
        .groupBy("claim_type", month_number("claim_date").alias("month"))
        .agg(
            count("*").alias("claim_rows"),
            F.sum(to_cents("claim_amount")).alias("cents"),
        )
    )
    calendar = (
        observed.select("claim_type")
        .distinct()
        .withColumn(
            "months", observed.agg(sequence(F.min("month"), F.max("month"))).scalar()
        )
        .select("claim_type", explode("months").alias("month"))
    )
    series = join_on(
        calendar, observed, ["claim_type", "month"], "left", null_safe=True
    )
    type_window = Window.partitionBy("claim_type").orderBy("month")
    window_12m = type_window.rowsBetween(-11, 0)
    prior_rows = lag("claim_rows", 12).over(type_window)
    return series.fillna(0, ["claim_rows", "cents"]).select(
        "claim_type",
        month_label("month").alias("claim_month"),
        "claim_rows",
        from_cents("cents").alias("total_claim_amount"),
        prior_rows.alias("prior_year_rows"),
        try_divide(col("claim_rows") - prior_rows, prior_rows).alias("yoy_change"),
        F.sum("claim_rows").over(window_12m).alias("rolling_12m_rows"),
        from_cents(F.sum("cents").over(window_12m)).alias("rolling_12m_amount"),
    )


def loss_ratios(
    claims: DataFrame, products: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute approved amount over estimated premium per product, by month and year to date."""
    premium = when(col("claim_id").isNotNull(), col("avg_premium"))
    approved_cents = when(col("status") == rules.approved, to_cents("claim_amount"))
    monthly_totals = (
        claims_with_versions(claims, products)
        .filter(col("product_code").isNotNull())
        .groupBy("product_code", month_number("claim_date").alias("month"))
        .agg(
            sum_or_zero(premium).alias("premium"),
            sum_or_zero(approved_cents).alias("cents"),
        )
    )
    ytd_window = Window.partitionBy("product_code", floor(col("month") / 12)).orderBy(
        "month"
    )
    ytd_totals = from_cents(F.sum("cents").over(ytd_window)), F.sum("premium").over(
        ytd_window
    )
    return monthly_totals.select(
        "product_code",
        month_label("month").alias("claim_month"),
        col("premium").alias("estimated_premium"),
        from_cents("cents").alias("approved_amount"),
        try_divide(from_cents("cents"), "premium").alias("loss_ratio"),
        try_divide(*ytd_totals).alias("ytd_loss_ratio"),
    )


def surge_days(claims: DataFrame, factor: float = 4, min_claims: int = 5) -> DataFrame:
    """Find days when a type's claim count is at least ``factor`` times its prior 28-day mean.

    Days with less than 28 days of history are excluded. Counting distinct claimants is expensive,
    so surges are identified first and only their claims are read again.
    """
    keys = ["claim_type", "claim_day"]
    dated = claims.withColumn("claim_day", col("claim_date").cast("date")).dropna(
        subset=keys
    )
    daily = materialize(
        dated.groupBy(keys).agg(
            count("*").alias("claim_rows"),
            money_sum("claim_amount").alias("total_claim_amount"),
        )
    )
    type_window = Window.partitionBy("claim_type").orderBy(unix_date("claim_day"))
    prior_rows = coalesce(
        F.sum("claim_rows").over(type_window.rangeBetween(-28, -1)), lit(0)
    )
    surges = (
        daily.select(
            *keys,
            "claim_rows",
            prior_rows.alias("prior_28d_rows"),
            "total_claim_amount"
        )
        .filter(col("claim_rows") >= min_claims)
        .filter(col("claim_rows") * 28 >= col("prior_28d_rows") * factor)
        .filter(datediff("claim_day", daily.agg(F.min("claim_day")).scalar()) >= 28)
    )
    return (
        lookup(dated.select(*keys, "customer_id"), surges, keys, "inner", few_keys=True)
        .groupBy(surges.columns)
        .agg(count_distinct("customer_id").alias("claimants"))
    )


def pending_backlog(
    claims: DataFrame, claim_updates: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the count and amount of pending claims at the end of each day of the feed.

    To avoid a full snapshot per day, each change contributes a delta from the claim's previous
    state. Daily deltas are then summed cumulatively, starting from the extract's backlog.
    """
    is_pending = col("status").eqNullSafe(rules.pending)
    cents = coalesce(when(is_pending, to_cents("claim_amount")), lit(0.0))
    opening_backlog = (
        claims.filter(is_pending)
        .groupBy("claim_id")
        .agg(count("*").alias("claims"), F.sum(cents).alias("cents"))
    )
    changes = build_daily_states(
        claim_updates, "claim_id", "status", "claim_amount"
    ).select(
        "claim_id",
        "day",
        is_pending.cast("bigint").alias("claims"),
        cents.alias("cents"),
    )

    def delta(name: str) -> Column:
        claim_window = Window.partitionBy("claim_id").orderBy(asc_nulls_first("day"))
        return (col(name) - lag(name, default=0).over(claim_window)).alias(name)

    def running_total(name: str) -> Column:
        """Return the cumulative sum. The unpartitioned window has only one row per day."""
        return F.sum(name).over(Window.orderBy(asc_nulls_first("day")))

    deltas = union_all([changes, opening_backlog]).select(
        "day", delta("claims"), delta("cents")
    )
    bounds = claim_updates.agg(
        F.min("updated_at").alias("first"), F.max("updated_at").alias("last")
    )
    days = sequence(col("first").cast("date"), col("last").cast("date"))
    calendar = bounds.select(explode(days).alias("day"))
    return (
        union_all([deltas, calendar])
        .groupBy("day")
        .agg(sum_or_zero("claims").alias("claims"), sum_or_zero("cents").alias("cents"))
        .select(
            "day",
            running_total("claims").alias("pending_claims"),
            when(running_total("claims") > 0, from_cents(running_total("cents")))
            .otherwise(0.0)
            .alias("pending_amount"),
        )
        .filter(col("day").isNotNull())
    )
