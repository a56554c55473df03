"""Joins from a large, possibly skewed table to a dimension."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    explode,
    last,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from lossbook.operators.reshape import union_all
from lossbook.operators.skew import HotKeys, HotKeySource, find_hot_keys

# Broadcast threshold in bytes for reference and summary tables.
SMALL_TABLE_LIMIT = 16 * 1024 * 1024

_SALT = "_salt"
_GENERATE_NODE_PATTERN = re.compile(r"^[ :+-]*Generate ", re.MULTILINE)


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    null_safe: bool = False,
    few_keys: bool = False,
    hot_keys: HotKeySource | None = None,
) -> DataFrame:
    """Join ``rows`` to a dimension on the shared ``keys`` and an optional ``where`` condition.

    A dimension within the session's broadcast threshold is broadcast, so ``rows`` is not shuffled.
    A larger dimension uses a shuffle join. If ``rows`` is small, as in a micro-batch, the
    dimension is first filtered to the matching keys.

    Before a shuffle, the join keys of ``rows`` are sampled eagerly and hot keys are salted. Spark's
    own skew handling does not apply when the dimension comes directly from an aggregation.
    Sampling executes the plan of ``rows`` an extra time. If that plan is a join, or the hot keys
    are already known, pass ``hot_keys`` instead.

    Set ``few_keys`` for low-cardinality keys such as product codes or countries. Shuffling on these
    is expensive, so ``SMALL_TABLE_LIMIT`` then overrides the session's broadcast threshold.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The result has the columns of
    ``rows`` followed by the dimension's non-key columns.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(dimension, SMALL_TABLE_LIMIT if few_keys else None):
        return join_on(
            rows, broadcast(dimension), keys, how, where=where, null_safe=null_safe
        )
    if fits_broadcast(rows):
        join_keys_df = broadcast(rows.select(*keys).distinct())
        dimension = join_on(
            dimension, join_keys_df, keys, "left_semi", null_safe=null_safe
        )
    if resolved_hot_keys := hot_keys() if hot_keys else find_hot_keys(rows, keys):
        rows, dimension = _salt_hot_keys(rows, dimension, keys, resolved_hot_keys)
        keys = [*keys, _SALT]
    return join_on(rows, dimension, keys, how, where=where, null_safe=null_safe).drop(
        _SALT
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``keys``, preserving the left column order. With ``null_safe``, null keys match."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            col(left_key).eqNullSafe(col(right_key))
            if null_safe
            else col(left_key) == col(right_key)
        )
        for left_key, right_key in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def fits_broadcast(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether the planner's size estimate for ``rows`` is at most ``max_bytes``.

    The estimate is based on input file sizes, is not reduced by filters or aggregations, and is
    unbounded when the size is unknown. It does not account for rows generated by ``explode``, so
    such plans are always rejected.
    """
    if max_bytes is None:
        max_bytes = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    plan = rows._jdf.queryExecution().optimizedPlan()
    return (
        plan.stats().sizeInBytes() <= max_bytes
        and not _GENERATE_NODE_PATTERN.search(plan.toString())
    )


def in_interval(value_col: str, start: str, end: str) -> Column:
    """Test whether a value is in a closed interval.

    A null end is unbounded; a null value or start never matches.
    """
    return col(value_col).between(col(start), coalesce(end, value_col))


def join_as_of(
    rows: DataFrame, history_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join each row to its key's state as of ``time_col`` and to its key's latest state.

    These are added as the structs ``then`` and ``now``, holding the remaining columns of
    ``history_df``. A state is effective from its own time; a null time means no lower bound. Both
    tables are unioned and sorted per key, so the cost does not multiply with the number of states.
    Each key is processed by a single task, so aggregate both tables to a calendar grain first to
    bound the rows per key.
    """
    state_cols = [name for name in history_df.columns if name not in (key, time_col)]
    states_df = history_df.dropna(subset=key).select(
        key, time_col, struct(*state_cols).alias("_state")
    )
    timeline_df = union_all([rows, states_df]).withColumn(
        "_is_row", col("_state").isNull()
    )
    window = Window.partitionBy(key).orderBy(asc_nulls_first(time_col), "_is_row")

    def last_state(frame_end: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return last("_state", ignorenulls=True).over(frame)

    state_exprs = {
        "then": last_state(Window.currentRow),
        "now": last_state(Window.unboundedFollowing),
    }
    return (
        timeline_df.withColumns(state_exprs)
        .filter("_is_row")
        .select(*rows.columns, *state_exprs)
    )


def _salt_hot_keys(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Salt rows with hot keys and replicate the matching dimension rows for each salt value.

    The salt is derived from the input partition ID. This distributes even exact duplicates, and a
    task retried after executor loss assigns each row the same salt as before.
    """
    salt = when(
        hot_keys.contain(keys), spark_partition_id() % hot_keys.pieces
    ).otherwise(0)
    # Equal numbers of different types hash differently.
    cast_keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    max_salt = when(hot_keys.contain(cast_keys), hot_keys.pieces - 1).otherwise(0)
    exploded_salts = explode(sequence(lit(0), max_salt))
    return rows.withColumn(_SALT, salt), dimension.withColumn(_SALT, exploded_salts)
