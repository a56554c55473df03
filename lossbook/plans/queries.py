"""Queries that build the logical model's tables from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.plans.customers import conform_customers
from lossbook.plans.fact import build_fact, claims_with_customers
from lossbook.plans.products import prepare_products
from lossbook.sources.tables import Tables


def customers_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers, keeping the highest-ranked record for each customer ID."""
    return conform_customers(Tables(spark, data_dir).customers)


def products_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions with ``effective_date`` and ``end_date`` parsed as dates."""
    return prepare_products(Tables(spark, data_dir).products)


def claims_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich claims with conformed customer attributes and flag unmatched claims."""
    tables = Tables(spark, data_dir)
    return claims_with_customers(tables.claims, tables.customers)


def fact_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to its customer and the product version effective on the date of loss."""
    tables = Tables(spark, data_dir)
    return build_fact(tables.claims, tables.customers, tables.products)
