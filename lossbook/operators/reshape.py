"""Helpers for combining DataFrames row-wise and column-wise."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_reports(
    label_col: str,
    tables: Mapping[str, DataFrame],
    report_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Build and union a report per table, with the table name in a leading ``label_col`` column."""
    return union_all(
        report_fn(rows).select(lit(name).alias(label_col), "*")
        for name, rows in tables.items()
    )


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row without a join."""
    unioned_df = union_all(single_row_dfs)
    return unioned_df.agg(*[F.max(name).alias(name) for name in unioned_df.columns])


def count_rows(rows: DataFrame, name: str = "row_count") -> DataFrame:
    """Return the row count as a lazily evaluated single-row DataFrame."""
    return rows.agg(count("*").alias(name))
