"""Value frequencies, ranges and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    row_number,
    try_divide,
)

from lossbook.functions.money import money_mean, money_sum
from lossbook.functions.ratios import sum_or_zero
from lossbook.operators.joins import lookup
from lossbook.operators.ordered import with_row_number
from lossbook.operators.reshape import union_all
from lossbook.quality.checks import is_negative
from lossbook.runtime.scratch import materialize

_COLUMN_KEYS = ("source", "column_name")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and ``value``, including nulls, in a single scan."""
    string_df = df.select([col(name).cast("string") for name in columns])
    unpivoted_df = string_df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )


def rank_values_by_frequency(counts: DataFrame, top: int | None = None) -> DataFrame:
    """Rank :func:`value_counts` output by descending frequency within each ``source`` and column.

    Dirty columns can have unbounded cardinality, so no column is ranked in a single task. The full
    ranking is computed in blocks; with ``top``, each task emits only its local top N values.
    """
    sort_order = [desc("row_count"), asc_nulls_last("value")]
    if top is None:
        return with_row_number(counts, _COLUMN_KEYS, sort_order)
    position = row_number().over(Window.partitionBy(*_COLUMN_KEYS).orderBy(sort_order))
    top_values = counts.withColumn("position", position).filter(col("position") <= top)
    return top_values.withColumn("position", col("position").cast("bigint"))


def compute_distribution_drift(
    baseline: DataFrame, recent: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure each column's distribution drift between ``baseline`` and ``recent``.

    ``shifted_share`` is the total variation distance, or the share of rows that must change for the
    distributions to match: 0 if identical, 1 if disjoint, and null if either table is empty.
    """
    datasets = {"baseline_rows": baseline, "recent_rows": recent}
    sum_exprs = [sum_or_zero(name).alias(name) for name in datasets]
    counts = union_all(
        value_counts(df, columns).withColumnRenamed("row_count", name)
        for name, df in datasets.items()
    )
    counts = materialize(counts.groupBy("column_name", "value").agg(*sum_exprs))
    frequencies = counts.toDF("column_name", "value", "before", "now")
    baseline_count = col("before")
    recent_count = col("now")
    share_diff = F.abs(
        try_divide(recent_count, "recent_rows")
        - try_divide(baseline_count, "baseline_rows")
    )
    return (
        lookup(
            frequencies,
            counts.groupBy("column_name").agg(*sum_exprs),
            ["column_name"],
            few_keys=True,
        )
        .groupBy("column_name", *datasets)
        .agg(
            count_if(baseline_count == 0).alias("new_values"),
            count_if(recent_count == 0).alias("vanished_values"),
            (F.sum(share_diff) / 2).alias("shifted_share"),
        )
    )


def summarise_claim_ranges(claims: DataFrame) -> DataFrame:
    """Return a single row with the claim date range and claim amount statistics."""
    return claims.agg(
        F.min("claim_date").alias("min_claim_date"),
        F.max("claim_date").alias("max_claim_date"),
        F.min("claim_amount").alias("min_amount"),
        F.max("claim_amount").alias("max_amount"),
        money_mean("claim_amount").alias("avg_amount"),
        money_sum("claim_amount").alias("total_amount"),
        count_if(is_negative("claim_amount")).alias("negative_amounts"),
    )
