"""Partition sizing, so that larger inputs produce more tasks rather than larger ones."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from lossbook.runtime.session import overridden

ROWS_PER_PARTITION = 250_000
# Target compressed bytes per task for file scans and shuffle reads, respectively.
FILE_BYTES = 16 * 1024 * 1024
SHUFFLE_BYTES = 8 * 1024 * 1024

_PARTITION_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def limit_task_size(
    spark: SparkSession, rows: int = 0, shuffle_bytes: int = SHUFFLE_BYTES
) -> AbstractContextManager[None]:
    """Limit task sizes within the context. ``rows`` estimates the largest shuffle's row count.

    Spark uses a fixed number of shuffle partitions and coalesces them by compressed size, but
    sorting or grouping takes tens of times that size in memory. Session settings that already
    produce smaller partitions are preserved. None of these settings affect results.
    """
    min_partitions = math.ceil(rows / ROWS_PER_PARTITION)
    settings = {
        key: max(int(current_value), min_partitions)
        for key in _PARTITION_CONFIG_KEYS
        if (current_value := spark.conf.get(key))
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, max_bytes in (
        ("spark.sql.files.maxPartitionBytes", FILE_BYTES),
        ("spark.sql.adaptive.advisoryPartitionSizeInBytes", shuffle_bytes),
    ):
        settings[key] = min(parse_bytes(spark.conf.get(key)), max_bytes)
    return overridden(spark, {key: str(value) for key, value in settings.items()})
