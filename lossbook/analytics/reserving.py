"""Reporting lag triangles and estimates of incurred but not reported (IBNR) claims."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lead,
    lit,
    product,
    sequence,
    try_divide,
    when,
)

from lossbook.functions.dates import month_label, month_number
from lossbook.functions.money import from_cents, to_cents
from lossbook.operators.joins import lookup
from lossbook.operators.survivors import first_row_per_key
from lossbook.runtime.scratch import materialize
from lossbook.sources.schemas import MESSAGE_ORDER


def reporting_triangle(claims: DataFrame, claim_updates: DataFrame) -> DataFrame:
    """Aggregate new claims by type, month of loss and months of reporting lag, with running totals.

    Covers losses that occurred in the months spanned by the feed, and returns a row for every cell
    observable by the feed's last month.
    """
    feed_range = claim_updates.agg(
        *[month_number(func("updated_at")) for func in (F.min, F.max)]
    )
    first_month, last_month = (lit(month).cast("int") for month in feed_range.first())
    cell_keys = ["claim_type", "origin", "lag_months"]
    observed = materialize(
        _first_reports(claims, claim_updates)
        .withColumn("origin", month_number("claim_date"))
        .withColumn("lag_months", month_number("updated_at") - col("origin"))
        .filter(col("claim_type").isNotNull())
        .filter((col("origin") >= first_month) & (col("lag_months") >= 0))
        .groupBy(cell_keys)
        .agg(count("*").alias("claims"), F.sum(to_cents("claim_amount")).alias("cents"))
    )
    grid = (
        observed.select("claim_type")
        .distinct()
        .withColumn("origin", explode(sequence(first_month, last_month)))
        .withColumn("lag_months", explode(sequence(lit(0), last_month - col("origin"))))
    )
    development_window = Window.partitionBy("claim_type", "origin").orderBy(
        "lag_months"
    )
    return (
        grid.join(observed, cell_keys, "left")
        .fillna(0, ["claims", "cents"])
        .select(
            "claim_type",
            month_label("origin").alias("origin_month"),
            "lag_months",
            col("claims").alias("reported_claims"),
            from_cents("cents").alias("reported_amount"),
            F.sum("claims").over(development_window).alias("cumulative_claims"),
            from_cents(F.sum("cents").over(development_window)).alias(
                "cumulative_amount"
            ),
        )
    )


def chain_ladder(triangle: DataFrame) -> DataFrame:
    """Project each origin of a :func:`reporting_triangle` to its ultimate number of claims.

    Exactly one origin ends at each lag, so one row per lag holds both that origin's latest count
    and the age-to-age factor. A running product from the highest lag gives the factor to ultimate.
    """
    development_window = Window.partitionBy("claim_type", "origin_month").orderBy(
        "lag_months"
    )
    cumulative_claims = col("cumulative_claims")
    is_latest = col("next").isNull()
    factor = try_divide(F.sum("next"), F.sum(when(~is_latest, cumulative_claims)))
    by_lag = (
        triangle.withColumn("next", lead(cumulative_claims).over(development_window))
        .groupBy("claim_type", col("lag_months").alias("latest_lag"))
        .agg(
            F.max(when(is_latest, col("origin_month"))).alias("origin_month"),
            F.max(when(is_latest, cumulative_claims)).alias("reported_claims"),
            coalesce(factor, lit(1.0)).alias("factor"),
        )
    )
    factor_window = Window.partitionBy("claim_type").orderBy(desc("latest_lag"))
    ultimate = col("reported_claims") * col("development_factor")
    return by_lag.withColumn(
        "development_factor", product("factor").over(factor_window)
    ).select(
        "claim_type",
        "origin_month",
        "latest_lag",
        "reported_claims",
        "development_factor",
        ultimate.alias("ultimate_claims"),
        (ultimate - col("reported_claims")).alias("unreported_claims"),
    )


def _first_reports(claims: DataFrame, claim_updates: DataFrame) -> DataFrame:
    """Return the first message for each claim that is not in the extract."""
    messages = claim_updates.filter(col("claim_id").isNotNull()).select(
        "claim_id", *MESSAGE_ORDER, "claim_type", "claim_date", "claim_amount"
    )
    earliest = first_row_per_key(messages, ["claim_id"], MESSAGE_ORDER)
    # Filter the extract to the feed's ids first to avoid shuffling it when the feed is small.
    existing_ids = lookup(
        claims.select("claim_id"),
        earliest.select("claim_id"),
        ["claim_id"],
        "left_semi",
    )
    return earliest.join(existing_ids.distinct(), "claim_id", "left_anti")
