"""Deduplication that keeps one complete row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from lossbook.functions import ColumnOrName, as_column
from lossbook.operators.reshape import named


def first_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return each key's first row by ascending ``order_by``, with ``aggregates`` over all its rows.

    Nulls sort first. Ties are broken by the remaining columns, so the result is independent of
    input order. Uses an aggregation rather than a window, so each task shuffles only one row per
    key, however many rows the key has.
    """
    return _select_row_per_key(F.min, rows, keys, order_by, aggregates)


def last_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Like :func:`first_row_per_key`, but return the last row in the sort order."""
    return _select_row_per_key(F.max, rows, keys, order_by, aggregates)


def nulls_last(*order_by: ColumnOrName) -> list[ColumnOrName]:
    """Return ascending sort expressions that place nulls last for each column."""
    return [
        expr for column in order_by for expr in (as_column(column).isNull(), column)
    ]


def _select_row_per_key(
    agg_fn: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: dict[str, Column],
) -> DataFrame:
    output_cols = [name for name in rows.columns if name not in aggregates]
    key_and_sort_cols = {*keys, *(expr for expr in order_by if isinstance(expr, str))}
    sort_struct = struct(
        *[
            expr if isinstance(expr, str) else expr.alias(f"_{i}")
            for i, expr in enumerate(order_by)
        ],
        *[name for name in output_cols if name not in key_and_sort_cols],
    )
    deduped_df = rows.groupBy(*keys).agg(
        agg_fn(sort_struct).alias("_row"), *named(aggregates)
    )
    return deduped_df.select(
        *[name if name in keys else f"_row.{name}" for name in output_cols], *aggregates
    )
