"""Merging of overlapping or nearby time intervals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit

from lossbook.operators.reshape import named


def merge_intervals(
    df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    gap: timedelta,
    **aggregates: Column
) -> DataFrame:
    """Merge intervals that share a key and are at most ``gap`` apart.

    Returns ``key``, ``start_col``, ``end_col`` and the ``aggregates`` for each merged interval.
    Each key is processed by a single task, so pre-aggregate individual events to one interval per
    :func:`time_slot`.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_opens", col(start_col) - previous_max_end > lit(gap))
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy(key, "_run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *named(aggregates)
        )
        .drop("_run")
    )


def time_slot(timestamp_col: str, duration: timedelta) -> Column:
    """Return the index of the tumbling window of size ``duration`` containing a local timestamp."""
    seconds = (col(timestamp_col) - lit("0001-01-01").cast("timestamp_ntz")).cast(
        "bigint"
    )
    return floor(seconds / duration.total_seconds())
