"""Data quality reports for a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.operators.reshape import union_reports
from lossbook.quality import checks, profiles
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.sources.tables import Tables


def dq_claims_profile(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Count duplicate IDs and invalid values in the claim extract and feed."""
    sources = Tables(spark, data_dir).named("claims", "claim_updates")
    return union_reports(
        "source", sources, lambda claims: profiles.profile_claims(claims, rules)
    )


def dq_customers_profile(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Count duplicate IDs, null IDs and invalid tiers in the customer extract and feed."""
    sources = Tables(spark, data_dir).named("customers", "customer_updates")
    return union_reports(
        "source",
        sources,
        lambda customers: profiles.profile_customers(customers, rules),
    )


def dq_products_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count version history violations in live and draft products."""
    sources = Tables(spark, data_dir).named("products", "product_drafts")
    return union_reports("source", sources, profiles.products_profile)


def dq_fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the fact table would pass the quality gate with live and draft products."""
    tables = Tables(spark, data_dir)
    product_tables = tables.named("products", "product_drafts")
    return profiles.profile_facts(tables.claims, tables.customers, product_tables)


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of the claim, customer and product extracts."""
    sources = Tables(spark, data_dir).named("claims", "customers", "products")
    return union_reports("source", sources, checks.null_counts)
