"""Profiling reports for a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.operators.reshape import union_reports
from lossbook.plans.customers import conform_customers
from lossbook.profiling import customer_keys, delivery, distributions, versions
from lossbook.sources.tables import Tables

CLAIM_CATEGORIES = ("claim_type", "status", "country")
CUSTOMER_CATEGORIES = ("tier", "country")


def profile_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each stage: sources, conformance, the customer join and the fact table."""
    tables = Tables(spark, data_dir)
    return delivery.count_rows_by_stage(
        tables.claims, tables.customers, tables.products
    )


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all values of each categorical source column by frequency."""
    return distributions.rank_values_by_frequency(
        _count_categorical_values(Tables(spark, data_dir))
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each categorical source column."""
    return distributions.rank_values_by_frequency(
        _count_categorical_values(Tables(spark, data_dir)), top=5
    )


def profile_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in categorical columns between each feed and its extract."""
    tables = Tables(spark, data_dir)
    comparisons = {
        "claim_updates": (tables.claims, tables.claim_updates, CLAIM_CATEGORIES),
        "customer_updates": (
            tables.customers,
            tables.customer_updates,
            CUSTOMER_CATEGORIES,
        ),
    }
    drift = {
        feed: distributions.compute_distribution_drift(*args)
        for feed, args in comparisons.items()
    }
    return union_reports("source", drift)


def profile_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer IDs with their registration date ranges."""
    return customer_keys.find_duplicate_groups(Tables(spark, data_dir).customers)


def duplicate_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw customer records with a duplicate non-null ID."""
    return customer_keys.find_duplicate_records(Tables(spark, data_dir).customers)


def profile_canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer records by whether they have a canonical name."""
    return customer_keys.count_canonical_names(Tables(spark, data_dir).customers)


def profile_canonical_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate customer IDs by their number of canonically named records."""
    return customer_keys.build_canonical_record_histogram(
        Tables(spark, data_dir).customers
    )


def conformance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether conformance keeps exactly one record for every valid customer ID."""
    customers = Tables(spark, data_dir).customers
    return customer_keys.audit_conformance(customers, conform_customers(customers))


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with no matching customer record."""
    tables = Tables(spark, data_dir)
    return customer_keys.find_claims_without_customer(tables.claims, tables.customers)


def orphan_claim_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each orphaned ID is recoverable from a late-arriving or null-ID record."""
    tables = Tables(spark, data_dir)
    return customer_keys.explain_orphan_ids(
        tables.claims, tables.customers, tables.customer_updates
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered live and draft product versions, flagging invalid ranges and overlaps."""
    return versions.build_version_history(
        Tables(spark, data_dir).named("products", "product_drafts")
    )


def profile_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims by claim type and matched product version."""
    tables = Tables(spark, data_dir)
    return versions.count_version_usage(tables.claims, tables.products)


def profile_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join fan-out (fact rows per claim ID) for live and draft products."""
    tables = Tables(spark, data_dir)
    sources = tables.named("products", "product_drafts")
    return union_reports(
        "source",
        sources,
        lambda products: versions.compute_join_fanout(tables.claims, products),
    )


def unmatched_product_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with no matching product version, labelled with a ``reason``."""
    tables = Tables(spark, data_dir)
    return versions.find_claims_without_version(tables.claims, tables.products)


def product_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how adopting the draft products would change version assignments and estimates."""
    tables = Tables(spark, data_dir)
    return versions.compute_change_impact(
        tables.claims, tables.products, tables.product_drafts
    )


def _count_categorical_values(tables: Tables) -> DataFrame:
    counts = {
        "claims": distributions.value_counts(tables.claims, CLAIM_CATEGORIES),
        "customers": distributions.value_counts(tables.customers, CUSTOMER_CATEGORIES),
    }
    return union_reports("source", counts)
