"""Tracking of the claim feed messages already applied to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from lossbook.operators.joins import lookup
from lossbook.sources.keyed_table import KeyedTable
from lossbook.sources.schemas import MESSAGE_ORDER


def get_applied_messages_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores the latest applied message for each claim."""
    return KeyedTable(spark, path, ["claim_id"], unique=True)


def filter_unapplied_messages(
    claim_updates: DataFrame, applied_table: KeyedTable
) -> DataFrame:
    """Return messages with a non-null claim id that are newer than the claim's last applied one.

    This lets a refresh accept the full feed, only new messages, or replayed messages.
    """
    valid_updates = claim_updates.filter(col("claim_id").isNotNull())
    if applied_table.latest_version() < 0:
        return valid_updates
    sort_key = struct(*MESSAGE_ORDER)
    last_applied = applied_table.rows_for(valid_updates).select(
        "claim_id", sort_key.alias("_applied")
    )
    return lookup(
        valid_updates,
        last_applied,
        ["claim_id"],
        "left_anti",
        where=sort_key <= col("_applied"),
    )
