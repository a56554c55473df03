"""Profiling of duplicate, null and orphaned customer IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from lossbook.functions.money import money_sum
from lossbook.functions.names import has_canonical_name, id_in_canonical_name
from lossbook.functions.ratios import sum_or_zero
from lossbook.operators.joins import lookup
from lossbook.operators.reshape import union_all
from lossbook.plans.customers import get_known_customer_ids
from lossbook.quality.checks import find_duplicate_keys

_KEY = "customer_id"


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Return each duplicate ID, including null, with its registration date range."""
    return find_duplicate_keys(
        customers,
        [_KEY],
        min_registration_date=F.min("registration_date"),
        max_registration_date=F.max("registration_date"),
    )


def find_duplicate_records(customers: DataFrame) -> DataFrame:
    """Return all records with a duplicate non-null ID, along with that ID's record count."""
    duplicates = lookup(
        customers, find_duplicate_keys(customers, [_KEY]), [_KEY], "inner"
    )
    return duplicates.withColumn("is_canonical_name", has_canonical_name())


def count_canonical_names(customers: DataFrame) -> DataFrame:
    """Count records by ``is_canonical_name``, which is null if the name or ID is missing."""
    is_canonical = has_canonical_name().alias("is_canonical_name")
    return customers.groupBy(is_canonical).agg(count("*").alias("row_count"))


def build_canonical_record_histogram(customers: DataFrame) -> DataFrame:
    """Count duplicate IDs by number of canonically named records (null if all names are null)."""
    duplicate_groups = find_duplicate_keys(
        customers.filter(col(_KEY).isNotNull()),
        [_KEY],
        canonical_records=F.sum(has_canonical_name().cast("bigint")),
    )
    return duplicate_groups.groupBy("canonical_records").agg(
        count("*").alias("customer_ids")
    )


def audit_conformance(
    raw_customers: DataFrame, conformed_customers: DataFrame
) -> DataFrame:
    """Return a single-row audit of whether conformance keeps each valid raw ID exactly once."""
    has_id = col(_KEY).isNotNull()
    raw_count = col("raw")
    clean_count = col("clean")
    audit = _count_rows_per_id(raw=raw_customers, clean=conformed_customers).agg(
        sum_or_zero(raw_count).alias("raw_rows"),
        sum_or_zero(when(~has_id, raw_count)).alias("raw_null_ids"),
        count_if(has_id & (raw_count > 0)).alias("valid_raw_ids"),
        sum_or_zero(clean_count).alias("clean_rows"),
        count_if(clean_count > 0).alias("clean_distinct_ids"),
        sum_or_zero(when(~has_id, clean_count)).alias("clean_null_ids"),
        count_if(clean_count > 1).alias("clean_duplicate_ids"),
        count_if(has_id & (clean_count == 0)).alias("lost_ids"),
    )
    discarded_count = col("raw_rows") - col("raw_null_ids") - col("clean_rows")
    return audit.withColumn("discarded_rows", discarded_count)


def compute_key_coverage(claims: DataFrame, customers: DataFrame) -> DataFrame:
    """Return a single-row summary of referential integrity between claims and customers.

    A null customer ID counts as one distinct value but never matches.
    """
    has_id = col(_KEY).isNotNull()
    claim_count = col("claims")
    customer_count = col("customers")
    coverage = _count_rows_per_id(claims=claims, customers=customers).agg(
        sum_or_zero(claim_count).alias("claim_rows"),
        sum_or_zero(customer_count).alias("customer_rows"),
        count_if(claim_count > 0).alias("distinct_claim_customers"),
        count_if(customer_count > 0).alias("distinct_customer_ids"),
        count_if(customer_count > 1).alias("duplicate_customer_ids"),
        sum_or_zero(when(~has_id, claim_count)).alias("null_customer_id"),
        sum_or_zero(when(has_id & (customer_count == 0), claim_count)).alias(
            "dangling_claims"
        ),
    )
    orphan_count = col("null_customer_id") + col("dangling_claims")
    return coverage.withColumn("orphan_claims", orphan_count)


def find_claims_without_customer(claims: DataFrame, customers: DataFrame) -> DataFrame:
    """Return claims with a null or unknown customer ID, labelled with a ``reason``."""
    orphans = lookup(claims, get_known_customer_ids(customers), [_KEY], "left_anti")
    reason = when(col(_KEY).isNull(), "NULL_ID").otherwise("DANGLING_ID")
    return orphans.withColumn("reason", reason)


def explain_orphan_ids(
    claims: DataFrame, customers: DataFrame, customer_updates: DataFrame
) -> DataFrame:
    """Find a recovery source for each customer ID used by claims but missing from the extract.

    The source may be a late-arriving feed record, or an extract record with a null ID and a matching
    canonical name. All inputs are grouped by ID first, so the joins reuse the same partitioning.
    """
    claim_totals = (
        claims.filter(col(_KEY).isNotNull())
        .groupBy(_KEY)
        .agg(
            count("*").alias("claim_rows"),
            money_sum("claim_amount").alias("total_claim_amount"),
        )
    )
    first_updates = customer_updates.groupBy(_KEY).agg(
        F.min("updated_at").alias("first_update_at")
    )
    name_matches = (
        customers.filter(col(_KEY).isNull())
        .select(id_in_canonical_name().alias(_KEY))
        .groupBy(_KEY)
        .agg(count("*").alias("named_records"))
    )
    recovery = (
        when(col("first_update_at").isNotNull(), "LATE_RECORD")
        .when(col("named_records") > 0, "CANONICAL_NAME")
        .otherwise("NONE")
    )
    return (
        claim_totals.join(get_known_customer_ids(customers), _KEY, "left_anti")
        .join(first_updates, _KEY, "left")
        .join(name_matches, _KEY, "left")
        .fillna({"named_records": 0})
        .withColumn("recovery", recovery)
    )


def _count_rows_per_id(**tables: DataFrame) -> DataFrame:
    """Count rows per ID, including null, in each table using a single shuffle and no joins."""
    tagged_ids = union_all(
        df.select(_KEY, lit(i).alias("table")) for i, df in enumerate(tables.values())
    )
    count_exprs = [
        count_if(col("table") == i).alias(name) for i, name in enumerate(tables)
    ]
    return tagged_ids.groupBy(_KEY).agg(*count_exprs)
