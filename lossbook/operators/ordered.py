"""Running totals and lag over groups that are too large for a single task.

A window function sends an entire group to one task. These operators split the sort order into
contiguous blocks, apply the window within each block, and carry one summary row per block forward.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from lossbook.functions import ColumnOrName
from lossbook.operators.joins import join_on
from lossbook.operators.skew import find_hot_keys
from lossbook.runtime.scratch import materialize

# Each range-partitioned block holds up to 2**16 rows.
_BLOCK_SIZE_BITS = 16

_BLOCK = "_block"
_GROUP = "_group"
_CARRY = "_carry"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """Add running totals of ``measures``, partitioned by ``keys`` and sorted by ``order_by``.

    For each name in ``measures``, ``<name>_through`` is the sum up to and including the current
    row, and ``<name>_total`` is the group total. Summing ``lit(1)`` gives row numbers. ``keys`` may
    be empty.

    ``block`` is an optional expression that is non-decreasing in the sort order and splits a group
    into moderately sized blocks. If omitted, the rows are range-partitioned and materialized once.
    """
    # Struct equality is null-safe, so the window and the join below can share one shuffle.
    df = df.withColumn(_GROUP, struct(*keys) if keys else lit(0))
    if block is None:
        df = _assign_range_blocks(df, [*keys, *order_by])
    else:
        # A nullable block adds a filter to one side of the join, so the input is computed twice.
        df = df.withColumn(_BLOCK, coalesce(block, lit(0)))

    block_keys = [_BLOCK, _GROUP]
    group_window = Window.partitionBy(_GROUP)
    preceding_blocks = group_window.orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = struct(
        *[F.sum(name).over(preceding_blocks).alias(name) for name in measures]
    )
    offsets_df = (
        df.groupBy(block_keys)
        .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
        .select(
            *block_keys,
            carry.alias(_CARRY),
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )
    block_window = (
        Window.partitionBy(block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = {
        f"{name}_through": F.sum(expr).over(block_window)
        for name, expr in measures.items()
    }
    running_totals = {
        f"{name}_through": col(f"{name}_through") + coalesce(col(_CARRY)[name], lit(0))
        for name in measures
    }
    return (
        df.withColumns(local_totals)
        .join(offsets_df, block_keys)
        .withColumns(running_totals)
        .drop(*block_keys, _CARRY)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a ``position`` column with the 1-based row number within each group."""
    numbered_df = with_running_totals(df, keys, order_by, {"_rows": lit(1)})
    return numbered_df.select(*df.columns, col("_rows_through").alias("position"))


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each distinct combination of ``keys`` and ``order_by`` with its predecessor.

    The ``previous`` struct holds the ``order_by`` columns of the preceding row in the group, or
    null for the first row. Non-skewed groups need one shuffle; only hot keys are split into blocks.
    """
    df = df.select(*keys, *order_by)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return _previous_in_window(df, keys, order_by)
    non_skewed_df = _previous_in_window(
        df.filter(~hot_keys.contain(keys)), keys, order_by
    )
    return non_skewed_df.unionByName(
        _previous_in_blocks(df.filter(hot_keys.contain(keys)), keys, order_by)
    )


def _previous_in_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    current = struct(*order_by)
    previous = lag(current).over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("previous", previous).filter(
        ~current.eqNullSafe(col("previous"))
    )


def _previous_in_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    partitioned_df = _assign_range_blocks(df.distinct(), [*keys, *order_by])
    block_keys = [*keys, _BLOCK]
    group_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    boundaries_df = (
        partitioned_df.groupBy(block_keys)
        .agg(F.max(struct(*order_by)).alias("_last"))
        .select(*block_keys, lag("_last").over(group_window).alias("_before_block"))
    )
    lagged_df = _previous_in_window(partitioned_df, block_keys, order_by)
    return join_on(lagged_df, boundaries_df, block_keys, null_safe=True).select(
        *df.columns, coalesce("previous", "_before_block").alias("previous")
    )


def _assign_range_blocks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Assign rows to contiguous, evenly sized blocks in sort order.

    Range boundaries are resampled each time the plan runs, so block IDs are materialized before
    any downstream use.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    block = shiftright(monotonically_increasing_id(), _BLOCK_SIZE_BITS)
    return materialize(sorted_df.withColumn(_BLOCK, block))
