"""Standalone queries for each mart and rollup, read from source tables without the quality gate."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.marts import portfolios
from lossbook.marts.cube import build_cube
from lossbook.marts.customers import customer_mart, build_tier_mart
from lossbook.marts.definitions import MARTS
from lossbook.marts.tallies import aggregate_counters, add_counters
from lossbook.plans.customers import conform_customers
from lossbook.plans.fact import claims_with_versions
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import materialize
from lossbook.sources.tables import Tables


def kpi_summary(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return a single row with the overall claim count, amounts and decision rates."""
    return MARTS["kpi_summary"].build(
        _build_claim_counters(Tables(spark, data_dir), rules), rules
    )


def product_summary(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate claims, decisions and estimated premium and commission by product version."""
    return MARTS["product_summary"].build(
        _build_claim_counters(Tables(spark, data_dir), rules), rules
    )


def risk_summary(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate claims and approvals by the risk category of the effective product version."""
    return MARTS["risk_summary"].build(
        _build_claim_counters(Tables(spark, data_dir), rules), rules
    )


def country_summary(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate claims and decisions by claim country."""
    return MARTS["country_summary"].build(
        _build_claim_counters(Tables(spark, data_dir), rules), rules
    )


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of claims for each status, including invalid statuses."""
    # The mart reads its input twice (per status and in total), so materialize to scan claims once.
    by_status = materialize(
        aggregate_counters(_build_claim_counters(Tables(spark, data_dir)), "status")
    )
    return MARTS["status_summary"].build(by_status)


def monthly_summary(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate claims and approvals by calendar month of the claim date."""
    return MARTS["monthly_summary"].build(
        _build_claim_counters(Tables(spark, data_dir), rules), rules
    )


def customer_tier_summary(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate claims, lifetime value and exact distinct claimant counts by customer tier."""
    tables = Tables(spark, data_dir)
    return build_tier_mart(
        tables.claims, conform_customers(tables.customers), tables.products, rules
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim totals and the latest claim for each customer and claim country."""
    tables = Tables(spark, data_dir)
    return customer_mart(
        tables.claims, conform_customers(tables.customers), tables.products
    )


def health_life_portfolio(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate health and life claims and decisions by customer tier, country and product."""
    tables = Tables(spark, data_dir)
    return portfolios.build_health_life_mart(
        tables.claims, tables.customers, tables.products, rules
    )


def health_life_portfolio_dense(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the health and life mart with all configured tiers, including those without claims."""
    return portfolios.fill_missing_tiers(
        health_life_portfolio(spark, data_dir, rules), rules
    )


def property_casualty_portfolio(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate property and casualty claims and estimates by country, risk and product version."""
    tables = Tables(spark, data_dir)
    return portfolios.build_property_casualty_mart(
        tables.claims, tables.products, rules
    )


def portfolio_by_country(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each portfolio's claim count and amount by country, ranked by claim volume."""
    return portfolios.by_country(_build_portfolio_marts(Tables(spark, data_dir), rules))


def portfolio_by_category(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each portfolio's claim count and approval rate by customer tier or risk category."""
    return portfolios.by_category(
        _build_portfolio_marts(Tables(spark, data_dir), rules)
    )


def portfolio_preview(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the first 20 rows of each portfolio mart, ordered by its key columns."""
    return portfolios.preview(_build_portfolio_marts(Tables(spark, data_dir), rules))


def portfolio_cube(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Build a cube over product, country, customer tier and year for BI tools."""
    tables = Tables(spark, data_dir)
    return build_cube(tables.claims, tables.customers, tables.products, rules)


def _build_claim_counters(
    tables: Tables, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    return add_counters(claims_with_versions(tables.claims, tables.products), rules)


def _build_portfolio_marts(
    tables: Tables, rules: BusinessRules
) -> dict[str, DataFrame]:
    return portfolios.build_portfolio_marts(
        tables.claims, tables.customers, tables.products, rules
    )
