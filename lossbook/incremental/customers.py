"""Maintenance of the customer dimension and customer tier history tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lossbook.incremental.changes import (
    UNCHANGED,
    mark_as_incoming,
    get_upsert_rows,
    is_stored,
)
from lossbook.plans.customers import conform_customers
from lossbook.plans.feeds import build_tier_history
from lossbook.sources.keyed_table import KeyedTable
from lossbook.sources.schemas import CUSTOMERS


def customers_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the conformed customers table, which tracks each row's last change type."""
    return KeyedTable(spark, path, ["customer_id"], unique=True)


def store_customers(table: KeyedTable, customers: DataFrame) -> None:
    """Initialize the table with the conformed records of an extract."""
    table.replace(conform_customers(customers).withColumn("change", lit(UNCHANGED)))


def merge_customer_feed(table: KeyedTable, customer_updates: DataFrame) -> None:
    """Upsert incoming records using the survivorship rules of :func:`conform_customers`.

    Message timestamps are ignored, so an older, higher-ranked record is kept over a newer one.
    """

    def resolve_upserts(df: DataFrame) -> DataFrame:
        # Columns outside the customer schema are only tie-breakers: on a tie, keep the stored row.
        candidates = df.select(
            *CUSTOMERS.names, (~is_stored()).alias("delivered"), "change"
        )
        deduplicated = conform_customers(candidates, known=F.max(is_stored()))
        return get_upsert_rows(deduplicated.drop("delivered"))

    table.merge(
        mark_as_incoming(customer_updates.select(CUSTOMERS.names)), resolve_upserts
    )


def changed_customers(table: KeyedTable) -> DataFrame:
    """Return the stored customers that a feed has inserted or updated."""
    return table.read().filter(col("change") != UNCHANGED)


def write_tier_history(
    customers: DataFrame, customer_updates: DataFrame, path: str
) -> None:
    """Overwrite the Parquet table of effective-dated tier history."""
    build_tier_history(customers, customer_updates).write.parquet(
        path, mode="overwrite"
    )
