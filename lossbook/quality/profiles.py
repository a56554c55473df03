"""Data quality profiles for the source and fact tables, each a lazily evaluated row of metrics."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from lossbook.functions.ratios import sum_or_zero
from lossbook.operators.reshape import count_rows, named, combine_single_rows
from lossbook.plans.customers import get_known_customer_ids
from lossbook.plans.fact import UNMATCHED, prepare_claims
from lossbook.plans.products import count_effective_versions
from lossbook.quality import checks
from lossbook.rules import DEFAULT_RULES, BusinessRules


def profile_claims(
    claims: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Count duplicate IDs, negative amounts, and invalid statuses and claim types."""
    row_checks = checks.build_claim_checks(rules)
    return combine_single_rows(
        checks.count_violations(claims, **row_checks),
        checks.count_duplicate_keys(claims, ["claim_id"], "duplicate_claim_ids"),
    ).select("row_count", "duplicate_claim_ids", *row_checks)


def profile_customers(
    customers: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Count duplicate IDs, null IDs and invalid tiers."""
    row_checks = {
        "null_customer_ids": col("customer_id").isNull(),
        "invalid_tier": checks.is_outside("tier", rules.customer_tiers),
    }
    return combine_single_rows(
        checks.count_violations(customers, **row_checks),
        checks.count_duplicate_keys(
            customers, ["customer_id"], "duplicate_customer_ids"
        ),
    ).select("row_count", "duplicate_customer_ids", *row_checks)


def products_profile(products: DataFrame) -> DataFrame:
    """Count duplicate versions, invalid date ranges, adjacent overlaps and invalid current flags."""
    row_checks = {
        "invalid_date_ranges": col("invalid_range"),
        "overlapping_product_versions": col("overlaps_next"),
        "open_ended_overlaps": col("open_ended_overlap"),
    }
    duplicates_col = "duplicate_product_versions"
    invalid_current_col = "products_with_invalid_current_version_count"
    return combine_single_rows(
        checks.count_violations(checks.flag_version_faults(products), **row_checks),
        checks.count_duplicate_keys(
            products, ["product_code", "version"], duplicates_col
        ),
        count_rows(
            checks.find_current_version_violations(products), invalid_current_col
        ),
    ).select("row_count", duplicates_col, *row_checks, invalid_current_col)


def profile_facts(
    claims: DataFrame, customers: DataFrame, product_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Profile the fact table that each product table would produce, with one row per ``source``.

    Claims are scanned twice for any number of tables: to shuffle by claim ID and by customer ID.
    """
    version_counts = _with_version_counts(claims, product_tables)
    row_counts = {
        source: F.sum(_fact_rows_per_claim(source)) for source in product_tables
    }
    known_ids = get_known_customer_ids(customers).withColumn("known", lit(True))
    counts_by_customer = (
        version_counts.groupBy("customer_id")
        .agg(*named(row_counts))
        .join(known_ids, "customer_id", "left")
    )
    totals = combine_single_rows(
        _claim_id_totals(version_counts, product_tables, {}),
        _customer_totals(counts_by_customer, product_tables, col("known").isNull()),
    )
    profiles = [
        struct(lit(source).alias("source"), *_fact_profile_columns(source))
        for source in product_tables
    ]
    return totals.select(inline(array(*profiles)))


def profile_claims_and_fact(
    claims: DataFrame,
    products: DataFrame,
    fact_by_customer: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a single row with ``claims`` and ``fact`` profile structs, using one additional scan.

    ``fact_by_customer`` is the fact table after both joins, aggregated to ``n_rows``. This
    reconciles the actual join output against an independent count of the source claims.
    """
    row_checks = checks.build_claim_checks(rules)
    product_tables = {"products": products}
    is_unmatched = col("customer_match_status") == UNMATCHED
    totals = combine_single_rows(
        _claim_id_totals(
            _with_version_counts(claims, product_tables), product_tables, row_checks
        ),
        _customer_totals(
            fact_by_customer.withColumnRenamed("n_rows", "products"),
            product_tables,
            is_unmatched,
        ),
    )
    return totals.select(
        struct("row_count", "duplicate_claim_ids", *row_checks).alias("claims"),
        struct(*_fact_profile_columns("products")).alias("fact"),
    )


def _with_version_counts(
    claims: DataFrame, product_tables: Mapping[str, DataFrame]
) -> DataFrame:
    df = prepare_claims(claims)
    for source, products in product_tables.items():
        df = count_effective_versions(df, products, source)
    return df


def _fact_rows_per_claim(source: str) -> Column:
    """Return a claim's fact row count: one per effective version, or one if none match."""
    return greatest(source, lit(1))


def _claim_id_totals(
    version_counts: DataFrame,
    sources: Collection[str],
    row_checks: Mapping[str, Column],
) -> DataFrame:
    """Count row violations and duplicate IDs before and after each product join in one pass."""
    all_checks = {
        **row_checks,
        **{f"{source}_uncovered": col(source) == 0 for source in sources},
    }
    counts_by_id = version_counts.groupBy("claim_id").agg(
        count("*").alias("row_count"),
        *named({source: F.sum(_fact_rows_per_claim(source)) for source in sources}),
        *named({name: count_if(check) for name, check in all_checks.items()}),
    )
    return counts_by_id.agg(
        count_if(col("row_count") > 1).alias("duplicate_claim_ids"),
        *named({f"{source}_repeated": count_if(col(source) > 1) for source in sources}),
        *named({name: sum_or_zero(name) for name in ("row_count", *all_checks)}),
    )


def _customer_totals(
    counts_by_customer: DataFrame, sources: Collection[str], is_unmatched: Column
) -> DataFrame:
    sum_exprs = {}
    for source in sources:
        sum_exprs[f"{source}_rows"] = sum_or_zero(source)
        sum_exprs[f"{source}_orphans"] = sum_or_zero(when(is_unmatched, col(source)))
    return counts_by_customer.agg(*named(sum_exprs))


def _fact_profile_columns(source: str) -> list[Column]:
    is_reconciled = col(f"{source}_rows") == col("row_count")
    duplicate_count = col(f"{source}_repeated")
    return named(
        {
            "fact_row_count": col(f"{source}_rows"),
            "raw_claim_count": col("row_count"),
            "row_count_reconciliation": is_reconciled,
            "duplicate_claim_ids": duplicate_count,
            "unmatched_products": col(f"{source}_uncovered"),
            "unmatched_customers": col(f"{source}_orphans"),
            "gate_passed": is_reconciled & (duplicate_count == 0),
        }
    )
