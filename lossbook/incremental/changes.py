"""Helpers for the ``change`` column, which records each stored row's last change type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

UNCHANGED = "UNCHANGED"
INSERTED = "INSERTED"
UPDATED = "UPDATED"
DELETED = "DELETED"


def mark_as_incoming(df: DataFrame) -> DataFrame:
    """Set ``change`` to null to distinguish incoming rows from stored rows during a merge."""
    return df.withColumn("change", lit(None).cast("string"))


def is_stored() -> Column:
    """Return whether a row in a merge comes from the target table."""
    return col("change").isNotNull()


def get_upsert_rows(deduplicated: DataFrame) -> DataFrame:
    """Return the incoming rows, labelled ``UPDATED`` if the key is ``known``, else ``INSERTED``."""
    change_type = when(col("known"), UPDATED).otherwise(INSERTED)
    return (
        deduplicated.filter(~is_stored())
        .withColumn("change", change_type)
        .drop("known")
    )
