"""Detection of hot keys, which have too many rows for a single task."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from lossbook.functions import ColumnOrName

SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows than this are small or indistinguishable from sampling noise.
MIN_SAMPLED_ROWS = 20
# A key is hot when its row count exceeds this fraction of an average shuffle partition.
HOT_PARTITION_SHARE = 0.5


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys and the number of salt buckets (``pieces``) per key."""

    hashes: tuple[int, ...]
    pieces: int

    def contain(self, keys: Sequence[ColumnOrName]) -> Column:
        """Return a non-null boolean column indicating whether the row's key is hot."""
        return xxhash64(*keys).isin(*self.hashes)


# Lazy provider of hot keys, called only when a shuffle is required.
HotKeySource = Callable[[], HotKeys | None]


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys by sampling the key columns. Return ``None`` if there are none.

    The result only affects how rows are distributed across tasks. Operators return the same rows
    regardless of which keys are classified as hot.
    """
    sample_df = df.select(xxhash64(*keys).alias("hash")).sample(SAMPLE_FRACTION, seed=0)
    frequent_keys_df = (
        sample_df.rollup("hash").count().filter(col("count") >= MIN_SAMPLED_ROWS)
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Upper bound on the number of hot keys. Take one extra row for the rollup total (sample size).
    max_hot_keys = math.ceil(num_partitions / HOT_PARTITION_SHARE)
    key_counts = dict(
        frequent_keys_df.orderBy(desc("count"), "hash").take(max_hot_keys + 1)
    )
    threshold = key_counts.pop(None, 0) / num_partitions * HOT_PARTITION_SHARE
    hot_counts = {key: count for key, count in key_counts.items() if count > threshold}
    if not hot_counts:
        return None
    # Several salt buckets can hash to the same partition, so size them well below the threshold.
    return HotKeys(
        tuple(hot_counts), pieces=math.ceil(4 * max(hot_counts.values()) / threshold)
    )


def lazy_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeySource:
    """Return a cached hot key provider, so joins of ``df`` or its subsets sample at most once."""
    return cache(lambda: find_hot_keys(df, keys))


def no_hot_keys() -> None:
    """Report no hot keys. Use as the provider for a table with unique keys."""
