"""Profiling of product version history and the join from claims to product versions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct, when

from lossbook.functions.ratios import sum_or_zero
from lossbook.operators.joins import lookup
from lossbook.operators.reshape import named, union_reports
from lossbook.plans.fact import (
    join_product_versions,
    prepare_claims,
    claims_with_versions,
)
from lossbook.plans.products import join_effective_versions, get_product_versions
from lossbook.quality.checks import flag_version_faults


def build_version_history(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Number each product table's versions and add the next effective date and violation flags."""
    sort_cols = (
        "product_code",
        "version",
        "effective_date",
        "end_date",
        "next_effective_date",
    )
    flag_cols = ("invalid_range", "overlaps_next", "open_ended_overlap")
    position = (
        row_number()
        .over(Window.partitionBy("source").orderBy(*sort_cols))
        .cast("bigint")
    )
    flagged_versions = union_reports("source", sources, flag_version_faults)
    return flagged_versions.select(
        "source", position.alias("position"), *sort_cols, *flag_cols
    )


def count_version_usage(claims: DataFrame, products: DataFrame) -> DataFrame:
    """Count fact rows by claim type and matched product version."""
    fact = claims_with_versions(claims, products)
    return fact.groupBy("claim_type", "product_version").agg(
        count("*").alias("row_count")
    )


def compute_join_fanout(claims: DataFrame, products: DataFrame) -> DataFrame:
    """Count claim IDs by number of fact rows. Duplicate claims and version overlaps both add rows."""
    return (
        claims_with_versions(claims, products)
        .groupBy("claim_id")
        .agg(count("*").alias("match_rows"))
        .groupBy("match_rows")
        .agg(count("*").alias("claims"))
        .withColumn("multiplied", col("match_rows") > 1)
    )


def find_claims_without_version(claims: DataFrame, products: DataFrame) -> DataFrame:
    """Return claims with no effective product version, labelled with a ``reason``."""
    versions = get_product_versions(products)
    start_dates = versions.groupBy("claim_type").agg(
        F.min("product_effective_date").alias("first_start"),
        F.max("product_effective_date").alias("last_start"),
    )
    claim_date = col("claim_date")
    reason = (
        when(col("first_start").isNull(), "UNKNOWN_PRODUCT")
        .when(claim_date.isNull(), "NO_DATE")
        .when(claim_date < col("first_start"), "BEFORE_FIRST")
        .when(claim_date < col("last_start"), "GAP")
        .otherwise("AFTER_LAST")
    )
    unmatched_claims = join_effective_versions(
        prepare_claims(claims), versions, "left_anti"
    )
    joined = lookup(unmatched_claims, start_dates, ["claim_type"], few_keys=True)
    return joined.select(
        "claim_id", "claim_type", claim_date, "claim_amount", reason.alias("reason")
    )


def compute_change_impact(
    claims: DataFrame, old_products: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Compare version assignments, premium and commission between old and new products.

    If multiple versions match, the highest by version, then premium, then commission rate is used so
    each claim counts once. The match depends only on claim type and date, so claims are
    pre-aggregated on those columns before joining.
    """
    daily_counts = (
        prepare_claims(claims)
        .groupBy("claim_type", "claim_date")
        .agg(count("*").alias("rows"), count("claim_id").alias("identified"))
    )
    resolved = _choose_version(
        _choose_version(daily_counts, old_products, "old"), new_products, "new"
    )

    def estimate_premium(scenario: str) -> Column:
        return col("identified") * col(f"{scenario}.avg_premium")

    def sum_commission(scenario: str) -> Column:
        return (
            sum_or_zero(
                estimate_premium(scenario).cast("double")
                * col(f"{scenario}.commission_rate")
            )
            / 100
        )

    scenarios = ("old", "new")
    version_cols = {
        f"{scenario}_version": col(f"{scenario}.product_version")
        for scenario in scenarios
    }
    return resolved.groupBy("claim_type", *named(version_cols)).agg(
        F.sum("rows").alias("claim_rows"),
        sum_or_zero(when(col("new_matches") > 1, col("rows"))).alias("ambiguous_rows"),
        *[
            sum_or_zero(estimate_premium(scenario)).alias(f"{scenario}_premium")
            for scenario in scenarios
        ],
        *[
            sum_commission(scenario).alias(f"{scenario}_commission")
            for scenario in scenarios
        ],
    )


def _choose_version(
    daily_counts: DataFrame, products: DataFrame, scenario: str
) -> DataFrame:
    version_struct = struct("product_version", "avg_premium", "commission_rate")
    return (
        join_product_versions(daily_counts, products)
        .groupBy(daily_counts.columns)
        .agg(
            F.max(version_struct).alias(scenario),
            count("product_code").alias(f"{scenario}_matches"),
        )
    )
