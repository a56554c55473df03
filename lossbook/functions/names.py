"""Column expressions for validating, parsing and normalizing customer names."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, lower, substr, trim, when

from lossbook.functions import ColumnOrName

# The master system names each customer with this prefix followed by the decimal id.
CANONICAL_PREFIX = "Customer_"


def has_canonical_name() -> Column:
    """Return whether ``name`` is canonical for ``customer_id``, or null if either is null."""
    return col("name") == _canonical_name(col("customer_id"))


def id_in_canonical_name() -> Column:
    """Extract the customer id from ``name``. Return null unless it is an exact canonical name."""
    parsed_id = substr("name", lit(len(CANONICAL_PREFIX) + 1)).try_cast("bigint")
    return when(col("name") == _canonical_name(parsed_id), parsed_id)


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a name, preserving accents and internal whitespace."""
    return lower(trim(name))


def _canonical_name(customer_id: Column) -> Column:
    return concat(lit(CANONICAL_PREFIX), customer_id.cast("string"))
