"""Data quality checks. Row-level checks are column predicates so they can share a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, count, count_if, inline, lead, lit, struct

from lossbook.operators.reshape import count_rows, named
from lossbook.plans.products import prepare_products
from lossbook.rules import BusinessRules


def is_negative(column: str) -> Column:
    """Flag negative values. Zero and null are not flagged."""
    return col(column).isNotNull() & (col(column) < 0)


def is_outside(column: str, allowed_values: Sequence[str]) -> Column:
    """Flag values with no exact match in ``allowed_values``. Nulls are not flagged."""
    return ~(col(column).isNull() | col(column).isin(*allowed_values))


def build_claim_checks(rules: BusinessRules) -> dict[str, Column]:
    """Return the row-level claim checks, keyed by violation metric name."""
    return {
        "negative_claim_amounts": is_negative("claim_amount"),
        "invalid_status": is_outside("status", rules.statuses),
        "invalid_claim_type": is_outside("claim_type", rules.claim_types),
    }


def count_violations(rows: DataFrame, **checks: Column) -> DataFrame:
    """Return a single row with the total ``row_count`` and each check's violation count."""
    count_exprs = {name: count_if(check) for name, check in checks.items()}
    return rows.agg(count("*").alias("row_count"), *named(count_exprs))


def null_counts(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per column with ``row_count`` and ``null_count``. Defaults to all columns."""
    row_count = count("*")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - count(name)).alias("null_count"),
        )
        for name in columns or rows.columns
    ]
    return rows.agg(array(*column_stats).alias("counts")).select(inline("counts"))


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their ``record_count``. Nulls are grouped as a single value."""
    key_counts = rows.groupBy(*keys).agg(
        count("*").alias("record_count"), *named(aggregates)
    )
    return key_counts.filter(col("record_count") > 1)


def count_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return a single row with the number of duplicated keys (not the number of duplicate rows)."""
    return count_rows(find_duplicate_keys(rows, keys), output_col)


def flag_version_faults(products: DataFrame) -> DataFrame:
    """Return prepared versions with ``next_effective_date`` and three non-null violation flags.

    ``invalid_range``: the start is null or after the end. ``overlaps_next``: the end is on or after
    the next version's start. ``open_ended_overlap``: the end is null but a later version exists.
    """
    version_window = Window.partitionBy("product_code").orderBy(
        "effective_date", "version", "end_date"
    )
    start, end, next_start = map(
        col, ("effective_date", "end_date", "next_effective_date")
    )
    row_checks = {
        "invalid_range": start.isNull() | (end < start),
        "overlaps_next": end >= next_start,
        "open_ended_overlap": end.isNull() & next_start.isNotNull(),
    }
    return (
        prepare_products(products)
        .withColumn("next_effective_date", lead(start).over(version_window))
        .withColumns(
            {name: check.eqNullSafe(True) for name, check in row_checks.items()}
        )
    )


def find_current_version_violations(products: DataFrame) -> DataFrame:
    """Return product codes without exactly one current version, unless all their flags are null."""
    versions_with_flag = products.filter(col("is_current").isNotNull())
    counts = versions_with_flag.groupBy("product_code").agg(
        count_if("is_current").alias("current_versions")
    )
    return counts.filter(col("current_versions") != 1)
