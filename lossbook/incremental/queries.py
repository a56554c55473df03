"""End-to-end runs of the incremental jobs: load the extract, apply the feed, read the result."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lossbook.functions.ratios import sum_or_zero
from lossbook.incremental import claims, customer_mart, customers, quarantine
from lossbook.incremental.changes import INSERTED, UNCHANGED, UPDATED
from lossbook.incremental.fact_months import MonthlyFact, is_in_months
from lossbook.operators.key_filter import BloomFilterJoin
from lossbook.operators.reshape import union_all
from lossbook.plans.customers import conform_customers
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import materialize, create_scratch_folder
from lossbook.sources.schemas import CLAIMS
from lossbook.sources.tables import Tables


def claims_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the claim feed and return all claims with their change type."""
    tables = Tables(spark, data_dir)
    target = claims.claims_table(spark, create_scratch_folder(spark, "claims"))
    claims.store_claims(target, tables.claims)
    claims.merge_claim_feed(target, tables.claim_updates)
    return target.read().select(*CLAIMS.names, "updated_at", "change")


def customers_conformed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed and return all customers with their change type."""
    tables = Tables(spark, data_dir)
    target = customers.customers_table(spark, create_scratch_folder(spark, "customers"))
    customers.store_customers(target, tables.customers)
    customers.merge_customer_feed(target, tables.customer_updates)
    return target.read()


def customer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of customer tiers, in the same format as product history."""
    tables = Tables(spark, data_dir)
    path = create_scratch_folder(spark, "tiers")
    customers.write_tier_history(tables.customers, tables.customer_updates, path)
    return spark.read.parquet(path)


def claim_updates_quarantine(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Validate the claim feed and return each message's result with any quarantine reasons."""
    root = create_scratch_folder(spark, "messages")
    quarantine.quarantine_feed(Tables(spark, data_dir).claim_updates, root, rules)
    return quarantine.read_outcomes(spark, root)


def fact_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's totals before and after a refresh, and whether it was rewritten."""
    tables = Tables(spark, data_dir)
    return _refreshed_months(tables, [tables.claim_updates]).drop("refresh")


def fact_partition_refresh_twice(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Compare partition totals across two refreshes, splitting the feed at 1 July of ``year``."""
    tables = Tables(spark, data_dir)
    before_cutoff = col("updated_at").cast("date") < lit(date(year, 7, 1))
    feed = tables.claim_updates
    return _refreshed_months(
        tables, [feed.filter(before_cutoff), feed.filter(~before_cutoff)]
    )


def fact_customer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the customer feed to the fact table and return all rows with their change type."""
    tables = Tables(spark, data_dir)
    fact = MonthlyFact(spark, create_scratch_folder(spark, "fact"))
    customer_table = customers.customers_table(
        spark, create_scratch_folder(spark, "customers")
    )
    customers.store_customers(customer_table, tables.customers)
    fact.store(tables.claims, customer_table.read(), tables.products)
    customers.merge_customer_feed(customer_table, tables.customer_updates)
    changed_customers = materialize(customers.changed_customers(customer_table))
    fact.apply_customers(changed_customers)
    change_type = when(col("change") == INSERTED, "NEWLY_MATCHED").otherwise(UPDATED)
    change_labels = changed_customers.select("customer_id", change_type.alias("change"))
    fact_rows = fact.read().drop("claim_month")
    labelled = BloomFilterJoin(fact_rows, change_labels, "customer_id").join(fact_rows)
    return labelled.fillna(UNCHANGED, ["change"])


def customer_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the stored customer mart that the claim feed inserts, updates or deletes."""
    tables = Tables(spark, data_dir)
    dimensions = materialize(conform_customers(tables.customers)), tables.products
    target = customer_mart.customer_mart_table(
        spark, create_scratch_folder(spark, "customer-mart")
    )
    customer_mart.store_customer_mart(target, tables.claims, *dimensions)
    sources = tables.claims, tables.claim_updates
    return customer_mart.refresh_customer_mart(target, *sources, *dimensions)


def _refreshed_months(tables: Tables, batches: Sequence[DataFrame]) -> DataFrame:
    """Load the fact table, apply batches in order, and compare totals before and after each."""
    spark = tables.claims.sparkSession
    fact = MonthlyFact(spark, create_scratch_folder(spark, "fact"))
    dimensions = materialize(conform_customers(tables.customers)), tables.products
    fact.store(tables.claims, *dimensions)
    reports, after = [], materialize(fact.totals())
    for batch_number, batch in enumerate(batches, start=1):
        rewritten_months = fact.apply_claims(batch, *dimensions)
        before, after = after, materialize(fact.totals())
        snapshots = union_all(
            totals.toDF("claim_month", f"rows_{suffix}", f"amount_{suffix}")
            for suffix, totals in (("before", before), ("after", after))
        )
        comparison = snapshots.groupBy("claim_month").agg(
            *[sum_or_zero(name).alias(name) for name in ("rows_before", "rows_after")],
            *[F.max(name).alias(name) for name in ("amount_before", "amount_after")],
        )
        is_rewritten = is_in_months(col("claim_month"), rewritten_months).alias(
            "rewritten"
        )
        reports.append(
            comparison.select(lit(batch_number).alias("refresh"), "*", is_rewritten)
        )
    return union_all(reports)
