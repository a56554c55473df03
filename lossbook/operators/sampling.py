"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
)

from lossbook.functions.hashing import row_hash
from lossbook.operators.ordered import with_running_totals
from lossbook.operators.skew import find_hot_keys

# Minimum number of blocks per stratum. The count also scales with the shuffle partition count.
_MIN_BLOCKS = 1000
# Sampled rows are replicated in chunks of this size so the work can be spread across tasks.
_COPIES_PER_CHUNK = 10_000


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], interval: int, seed: int
) -> DataFrame:
    """Sample ``ceiling(n / interval)`` of the ``n`` rows in each stratum with equal probability.

    Uses circular systematic sampling: each stratum is ordered by a content hash, and every
    ``interval``-th row is selected from a random start. The sample therefore depends only on the
    data and the seed, and duplicate rows are sampled in proportion to their count.

    Adds ``stratum_rows`` and a sampling ``weight`` that sums to the stratum size.
    """
    hashed_df = _count_copies(rows).withColumn("_ticket", row_hash(rows.columns, seed))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = shiftright(
        "_ticket", 64 - max(4 * num_partitions, _MIN_BLOCKS).bit_length()
    )
    order_by = ["_ticket", *rows.columns]
    ranked_df = with_running_totals(
        hashed_df, strata, order_by, {"_rows": col("_copies")}, block
    )

    stratum_size = col("_rows_total")
    sample_size = ceil(stratum_size / interval)

    def count_draws_before(position: Column) -> Column:
        return floor(position / stratum_size) * sample_size + ceil(
            position % stratum_size / interval
        )

    end = col("_rows_through") + pmod(row_hash(strata, seed), stratum_size)
    draws_df = ranked_df.select(
        *rows.columns,
        stratum_size.alias("stratum_rows"),
        (stratum_size / sample_size).alias("weight"),
        (count_draws_before(end) - count_draws_before(end - col("_copies"))).alias(
            "_draws"
        ),
    )
    return _replicate_rows(draws_df.filter(col("_draws") > 0), "_draws")


def _count_copies(rows: DataFrame) -> DataFrame:
    """Collapse heavily duplicated rows into one with a ``_copies`` count. Other rows get 1."""
    single_copy_df = rows.withColumn("_copies", lit(1))
    hot_keys = find_hot_keys(rows, rows.columns)
    if hot_keys is None:
        return single_copy_df
    is_hot = hot_keys.contain(rows.columns)
    hot_counts_df = (
        rows.filter(is_hot).groupBy(rows.columns).agg(count("*").alias("_copies"))
    )
    return single_copy_df.filter(~is_hot).unionByName(hot_counts_df)


def _replicate_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, spreading large counts across tasks."""
    chunk_size = lit(_COPIES_PER_CHUNK)
    remaining_copies = explode(sequence(col(count_col), lit(1), -chunk_size))
    chunks_df = rows.withColumn(count_col, remaining_copies).repartition(*rows.columns)
    copy_index = explode(sequence(lit(1), least(count_col, chunk_size)))
    return chunks_df.withColumn(count_col, copy_index).drop(count_col)
