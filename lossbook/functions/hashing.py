"""Row-level hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, it encodes null positions."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))
