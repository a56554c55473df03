"""Exact order statistics of amounts, without sorting or shuffling the full table.

The first pass builds a histogram per group and finds the bucket (``band``) containing each target.
The second pass computes running totals over only those buckets, typically under 1% of the rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from lossbook.functions.money import to_cents
from lossbook.operators.joins import lookup
from lossbook.operators.ordered import with_running_totals
from lossbook.operators.survivors import first_row_per_key
from lossbook.runtime.scratch import materialize

# Buckets per factor of e in the amount: coarse for the histogram, fine for the running totals.
_COARSE_RESOLUTION = 64
_FINE_RESOLUTION = 64 * 1024


def reaches_percentile(percent: int) -> Column:
    """Return a condition that first holds at rank ``ceiling(n * percent / 100)`` of ``n``."""
    return col("rows_through") * 100 >= col("group_rows") * percent


def find_min_amount_where(
    df: DataFrame, keys: Sequence[str], amount_col: str, targets: Mapping[str, Column]
) -> DataFrame:
    """Find the minimum amount that satisfies each target's condition in each group.

    A condition may reference ``amount``, the inclusive cumulative count and sum (``rows_through``,
    ``cents_through``) and the group totals (``group_rows``, ``group_cents``). It must be monotonic:
    once true, it stays true for all higher amounts. Null amounts are ignored.

    The result has ``keys``, ``target`` and ``amount``, the count and sum of the strictly lower
    amounts (``rows_below``, ``cents_below``), and ``group_rows``, ``group_cents``, ``group_max``.
    """
    amounts_df = (
        df.select(*keys, col(amount_col).alias("amount"))
        .filter(col("amount").isNotNull())
        .withColumn("band", _amount_bucket(_COARSE_RESOLUTION))
    )
    meets_target = coalesce(
        *[when(col("target") == name, condition) for name, condition in targets.items()]
    )
    target_keys = [*keys, "target"]

    exploded_targets = explode(lit(list(targets)))
    matches_df = (
        _build_histogram(amounts_df, keys)
        .withColumn("target", exploded_targets)
        .filter(meets_target)
    )
    buckets_df = first_row_per_key(matches_df, target_keys, ["band"]).select(
        *target_keys,
        "band",
        col("amount").alias("band_max"),
        (col("rows_through") - col("rows")).alias("rows_before_band"),
        (col("cents_through") - col("cents")).alias("cents_before_band"),
        "group_rows",
        "group_cents",
        "group_max",
    )

    buckets_df = materialize(buckets_df)
    candidates_df = lookup(
        amounts_df, buckets_df, [*keys, "band"], "inner", null_safe=True, few_keys=True
    )
    # The bucket's maximum is known to match, even if floating-point sums round differently here.
    matches_df = _compute_cumulative_totals(candidates_df, target_keys).filter(
        meets_target | (col("amount") == col("band_max"))
    )
    results_df = matches_df.select(
        *target_keys,
        "amount",
        (col("rows_through") - col("rows")).alias("rows_below"),
        (col("cents_through") - col("cents")).alias("cents_below"),
        "group_rows",
        "group_cents",
        "group_max",
    )
    return first_row_per_key(results_df, target_keys, ["amount"])


def _amount_bucket(resolution: int) -> Column:
    """Return a log-scale bucket index: non-decreasing, with low cardinality over all doubles."""
    return floor(signum("amount") * log1p(F.abs("amount")) * resolution)


def _count_and_sum_aggregates() -> list[Column]:
    return [count("*").alias("rows"), F.sum(to_cents("amount")).alias("cents")]


def _build_histogram(amounts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and bucket, with its maximum amount and cumulative totals."""
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy("band")
    buckets_df = amounts_df.groupBy(*keys, "band").agg(
        *_count_and_sum_aggregates(), F.max("amount").alias("amount")
    )
    return buckets_df.withColumns(
        {
            "rows_through": F.sum("rows").over(cumulative_window),
            "cents_through": F.sum("cents").over(cumulative_window),
            "group_rows": F.sum("rows").over(group_window),
            "group_cents": F.sum("cents").over(group_window),
            "group_max": F.max("amount").over(group_window),
        }
    )


def _compute_cumulative_totals(
    candidates_df: DataFrame, target_keys: Sequence[str]
) -> DataFrame:
    """Return group-wide cumulative totals for each distinct amount in the selected buckets."""
    amount_totals_df = candidates_df.groupBy(candidates_df.columns).agg(
        *_count_and_sum_aggregates()
    )
    measures = {"rows": col("rows"), "cents": col("cents")}
    return with_running_totals(
        amount_totals_df,
        target_keys,
        ["amount"],
        measures,
        block=_amount_bucket(_FINE_RESOLUTION),
    ).withColumns(
        {
            "rows_through": col("rows_before_band") + col("rows_through"),
            "cents_through": col("cents_before_band") + col("cents_through"),
        }
    )
