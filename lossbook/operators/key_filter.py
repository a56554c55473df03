"""Bloom filters that identify non-matching join rows in a large table without a shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    floor,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from lossbook.operators.joins import SMALL_TABLE_LIMIT, fits_broadcast, lookup
from lossbook.operators.skew import lazy_hot_keys
from lossbook.runtime.scratch import materialize

# This many keys per 64-bit cell gives a false positive rate of about 1 in 30.
KEYS_PER_CELL = 8
# Caps the filter at 64 MB. Past that, extra false positives cost time but do not affect results.
MAX_BLOCKS = 65_536

_BLOCK_CELLS, _BITS_PER_KEY = 128, 4


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over a ``key`` column, stored as a small DataFrame of ``blocks``."""

    key: str
    blocks: DataFrame
    cells: int

    @classmethod
    def of(cls, table: DataFrame, key: str) -> "KeyFilter":
        """Build a filter containing every key in ``table``. Scans the table twice."""
        num_blocks = min(
            MAX_BLOCKS, table.count() // (KEYS_PER_CELL * _BLOCK_CELLS) + 1
        )
        num_cells = num_blocks * _BLOCK_CELLS
        empty_cells_df = table.sparkSession.range(num_cells).select("id", lit(0))
        blocks_df = (
            table.select(*_bloom_cell_and_mask(key, num_cells))
            .union(empty_cells_df)
            .toDF("cell", "bits")
            .groupBy("cell")
            .agg(bit_or("bits").alias("bits"))
            .groupBy(floor(col("cell") / _BLOCK_CELLS).alias("_block"))
            .agg(
                sort_array(collect_list(struct("cell", "bits")))["bits"].alias("_cells")
            )
        )
        return cls(key, materialize(blocks_df), num_cells)

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is in the filter, plus false positives. Key types must match."""
        return self._tested(rows, "left_semi")

    def refused(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, whose keys are definitely absent."""
        return self._tested(rows, "left_anti")

    def _tested(self, rows: DataFrame, how: str) -> DataFrame:
        cell, mask = _bloom_cell_and_mask(self.key, self.cells)
        cell_bits = get("_cells", (cell % _BLOCK_CELLS).cast("int"))
        conditions = [
            floor(cell / _BLOCK_CELLS) == col("_block"),
            cell_bits.bitwiseAND(mask) == mask,
        ]
        return rows.join(broadcast(self.blocks), conditions, how)


class BloomFilterJoin:
    """Joins a large ``table``, or subsets of it, to a dimension that few of its rows match.

    If the dimension is too large to broadcast, a Bloom filter of its keys is broadcast instead.
    Only the rows that pass the filter are shuffled and joined.
    """

    def __init__(self, table: DataFrame, dimension: DataFrame, key: str) -> None:
        self._dimension = dimension
        self._key = key
        self._filter = None
        if _should_prefilter(table, dimension, key):
            self._filter = KeyFilter.of(dimension, key)
            table = self._filter.passed(table)
        self._hot_keys = lazy_hot_keys(table, [key])

    def join(
        self, rows: DataFrame, how: str = "left", where: Column | None = None
    ) -> DataFrame:
        """Join ``rows`` to the dimension, with the same result as :func:`lookup`."""
        join_options = {"where": where, "few_keys": True, "hot_keys": self._hot_keys}
        candidates_df = self._filter.passed(rows) if self._filter else rows
        joined_df = lookup(
            candidates_df, self._dimension, [self._key], how, **join_options
        )
        if self._filter and how in ("left", "left_anti"):
            return joined_df.unionByName(
                self._filter.refused(rows), allowMissingColumns=True
            )
        return joined_df


def prefilter_dimension(dimension: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Prune a large dimension with a Bloom filter, dropping most keys absent from ``rows``."""
    if not _should_prefilter(rows, dimension, key):
        return dimension
    return KeyFilter.of(rows, key).passed(dimension)


def _should_prefilter(rows: DataFrame, dimension: DataFrame, key: str) -> bool:
    # Equal numbers of different types hash differently.
    key_types_match = rows.schema[key].dataType == dimension.schema[key].dataType
    return key_types_match and not fits_broadcast(dimension, SMALL_TABLE_LIMIT)


def _bloom_cell_and_mask(key: str, num_cells: int) -> tuple[Column, Column]:
    """Return a key's cell index and its bitmask within that cell."""
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    mask = lit(0)
    for i in range(_BITS_PER_KEY):
        bit_position = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_position))
    return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_cells, mask
