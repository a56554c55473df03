"""Conformed customer dimension with one record per customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_date

from lossbook.functions.names import has_canonical_name
from lossbook.operators.survivors import first_row_per_key, nulls_last


def conform_customers(customers: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate customers, keeping one complete record per non-null ``customer_id``.

    Canonical names rank first, then other names, then null names. Ties are broken by latest
    registration date, highest lifetime value, and finally ascending name, country and tier. This
    is a total order, so deduplication is idempotent and can be applied incrementally.

    ``aggregates`` are computed over all of a customer's records and added as columns.
    """
    survivorship_order = nulls_last(
        ~has_canonical_name(),
        -unix_date("registration_date"),
        -col("lifetime_value"),
        "name",
        "country",
        "tier",
    )
    identified_df = customers.filter(col("customer_id").isNotNull())
    return first_row_per_key(
        identified_df, ["customer_id"], survivorship_order, **aggregates
    )


def get_known_customer_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null customer IDs, for joins that only check existence."""
    return (
        customers.select("customer_id")
        .filter(col("customer_id").isNotNull())
        .distinct()
    )
