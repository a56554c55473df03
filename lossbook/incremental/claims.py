"""Incremental maintenance of the current-state claims table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lossbook.incremental.changes import (
    UNCHANGED,
    mark_as_incoming,
    get_upsert_rows,
    is_stored,
)
from lossbook.operators.survivors import last_row_per_key
from lossbook.sources.keyed_table import KeyedTable
from lossbook.sources.schemas import CLAIM_UPDATES, MESSAGE_ORDER


def claims_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the claims table, which tracks each row's last applied message and change type."""
    return KeyedTable(spark, path, ["claim_id"])


def store_claims(table: KeyedTable, claims: DataFrame) -> None:
    """Initialize the table from an extract, preserving duplicates and null ids."""
    null_metadata = {
        name: lit(None).cast(CLAIM_UPDATES[name].dataType) for name in MESSAGE_ORDER
    }
    table.replace(claims.withColumns({**null_metadata, "change": lit(UNCHANGED)}))


def merge_claim_feed(table: KeyedTable, claim_updates: DataFrame) -> None:
    """Upsert each claim's latest message, replacing all its rows unless a newer one is stored.

    The merge is idempotent, and batches can be applied in any order.
    """

    def resolve_upserts(df: DataFrame) -> DataFrame:
        order_by = [*MESSAGE_ORDER, is_stored()]
        return get_upsert_rows(
            last_row_per_key(df, ["claim_id"], order_by, known=F.max(is_stored()))
        )

    table.merge(
        mark_as_incoming(claim_updates.filter(col("claim_id").isNotNull())),
        resolve_upserts,
    )
