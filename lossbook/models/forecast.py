"""Forecast a year of monthly claim counts per type using constant growth and yearly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    lag,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from lossbook.functions.dates import month_label, month_number
from lossbook.functions.ratios import clamp, sum_or_zero
from lossbook.operators.reshape import union_all
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import materialize

# Weight of each year relative to the next. Keep this at or below the minimum growth factor so that
# the trend adjustment cannot make an earlier year outweigh a later one.
YEARLY_DECAY = 0.5
# A storm day exceeds this multiple of its month's median daily count, plus a margin for low counts.
STORM_FACTOR, STORM_MARGIN = 3, 5
# The yearly growth factor is shrunk towards 1 with this pseudo-count, then clamped to this range.
GROWTH_PRIOR_CLAIMS = 50
GROWTH_RANGE = (0.5, 2.0)


def forecast_monthly_claims(
    claims_df: DataFrame, year: int, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return forecast and actual claim counts for each valid claim type and month of ``year``.

    Each forecast is a weighted mean of the same month in all earlier years, trend-adjusted to
    ``year``. Weights decay with age and are proportional to yearly volume, so sparse claims from
    before record keeping began are not mistaken for a low-volume year. Storm days in the history
    are replaced with the month's median daily count, since storms do not recur annually.
    """
    month = col("month")
    history = col("history")
    weight = col("weight")
    age = year - floor(month / 12)
    type_window = Window.partitionBy("claim_type")
    season_window = Window.partitionBy("claim_type", month % 12)

    first_month = F.min(when(col("actual_claims") > 0, month)).over(type_window)
    historical_count = when(
        month.between(first_month, year * 12 - 1), col("ordinary_claims")
    )
    volume = avg(history).over(Window.partitionBy("claim_type", age))
    relative_volume = when(
        history.isNotNull(), try_divide("volume", F.max("volume").over(type_window))
    )

    previous_year = lag(struct(history, "fullness"), 12).over(
        type_window.orderBy(month)
    )
    pair_weight = weight / YEARLY_DECAY * col("year_before.fullness")
    current_total, previous_total = (
        F.sum(pair_weight * counts).over(type_window) + GROWTH_PRIOR_CLAIMS
        for counts in (history, col("year_before.history"))
    )
    growth = clamp(coalesce(current_total / previous_total, lit(1.0)), *GROWTH_RANGE)

    def trend_adjusted_mean(window: Window) -> Column:
        return try_divide(
            F.sum(weight * history).over(window), F.sum("level").over(window)
        )

    forecast = coalesce(
        trend_adjusted_mean(season_window), trend_adjusted_mean(type_window), lit(0.0)
    )
    return (
        _count_monthly_claims(claims_df, year, rules)
        .withColumn("history", historical_count)
        .withColumn("volume", volume)
        .withColumn("fullness", relative_volume)
        .withColumns(
            {
                "weight": col("fullness") * YEARLY_DECAY**age,
                "year_before": previous_year,
            }
        )
        .withColumn("level", col("fullness") * (YEARLY_DECAY / growth) ** age)
        .withColumn("forecast_claims", forecast)
        .filter(month >= year * 12)
        .withColumn("claim_month", month_label(month))
        .select("claim_type", "claim_month", "actual_claims", "forecast_claims")
    )


def _count_monthly_claims(
    claims_df: DataFrame, year: int, rules: BusinessRules
) -> DataFrame:
    """Return actual and storm-adjusted claim counts for every type and month through ``year``."""
    first_month = year * 12
    last_month = year * 12 + 11
    count = col("actual_claims")
    median = F.median(count).over(Window.partitionBy("claim_type", "month"))
    adjusted_count = when(
        count > STORM_FACTOR * median + STORM_MARGIN, median
    ).otherwise(count)
    daily_df = materialize(
        claims_df.filter(col("claim_type").isin(*rules.claim_types))
        .groupBy("claim_type", col("claim_date").cast("date").alias("day"))
        .agg(F.count("*").alias("actual_claims"))
        .withColumn("month", month_number("day"))
        .filter(col("month") <= last_month)
        .withColumn("ordinary_claims", adjusted_count)
    )
    months_df = daily_df.agg(
        sequence(least(F.min("month"), lit(first_month)), lit(last_month)).alias(
            "months"
        )
    )
    calendar_df = months_df.select(explode("months").alias("month")).withColumn(
        "claim_type", explode(lit(list(rules.claim_types)))
    )
    sum_exprs = [
        sum_or_zero(name).alias(name) for name in ("actual_claims", "ordinary_claims")
    ]
    return (
        union_all([daily_df, calendar_df])
        .groupBy("claim_type", "month")
        .agg(*sum_exprs)
    )
