"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each distinct fingerprint gets a vector of Hamming distances to fixed reference fingerprints
(pivots). By the triangle inequality, two fingerprints cannot match if their vectors differ by more
than ``max_distance`` in any coordinate. The remaining candidate pairs are verified by their exact
Hamming distance.

Pivot distances concentrate around 32, so they are unsuitable as partition keys. Partitioning uses
the pigeonhole principle instead: if the bits are split into b blocks, matching fingerprints differ
in at most ``max_distance`` of them. Neither step introduces false negatives.
"""

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lossbook.llm.text import TokenizedTexts
from lossbook.llm.workers import map_texts, prepare_workers
from lossbook.operators.components import connected_components
from lossbook.operators.joins import lookup
from lossbook.runtime.scratch import materialize

BITS = 64
SHINGLE_SEED = 42
# The block count grows until a bucket is expected to hold at most this many unrelated fingerprints.
EXPECTED_BUCKET_ROWS = 64
_PIVOTS_PER_PASS = 8
# Lookup table from a byte value to its vote (+1 or -1) for each of its bits.
_BIT_VOTES_BY_BYTE = np.where(np.arange(256)[:, None] >> np.arange(8) & 1, 1.0, -1.0)


@dataclass(frozen=True)
class SimHash:
    """Near-duplicate detection settings. ``pivots`` and ``tile_rows`` only affect performance."""

    shingle_words: int = 4
    max_distance: int = 4
    pivots: int = 32
    tile_rows: int = 1024

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.pivots, self.tile_rows) < 1:
            raise ValueError("shingle_words, pivots and tile_rows must be positive")
        if not 0 <= self.max_distance < BITS:
            raise ValueError(f"max_distance must be from 0 to {BITS - 1}")


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, signed 64-bit ``fingerprint`` and ``component_id``.

    ``component_id`` is the lowest id in the row's group, and is null only if all its ids are null.
    A text shorter than a shingle is treated as one shingle. A null text, or one without words, has
    fingerprint 0 and is matched like any other. Duplicate rows are preserved. Other columns are
    ignored.
    """
    grouped = _assign_duplicate_groups(docs, settings, id_col, text_col)
    return grouped.select("id", "fingerprint", "first.id").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, choosing the lowest id (nulls last).

    Ties on id are broken by text hash, and arbitrarily if the text is also equal. Texts are
    shuffled only if the keys of the rows to drop are too large to broadcast.
    """
    grouped = _assign_duplicate_groups(docs, settings, id_col, text_col).filter(
        "has_duplicates"
    )
    is_canonical = col("first.id").eqNullSafe(col("id")) & (
        col("first.digest") == col("digest")
    )
    key_counts = grouped.groupBy("id", "digest", is_canonical.alias("stays")).count()
    duplicate_keys = materialize(
        key_counts.filter(~col("stays") | (col("count") > 1)).drop("count")
    )
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        col(id_col).alias("id"),
        xxhash64(col(text_col).cast("string")).alias("digest"),
    )

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return lookup(
            keyed_docs, keys, ["id", "digest"], how, null_safe=True, few_keys=True
        )

    deduplicated = filter_by_keys(duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("stays")
    if not tied_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            filter_by_keys(tied_keys, "left_semi").dropDuplicates(["id", "digest"])
        )
    return deduplicated.select("doc.*")


def compute_fingerprints(texts: pa.StringArray, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash. A bit is set if over half of the shingle hashes have it set."""
    shingles, text_indices = _shingles(
        TokenizedTexts(pc.ascii_lower(texts)), shingle_words
    )
    encoded = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = array("Q", map(xxh64_intdigest, encoded, repeat(SHINGLE_SEED)))
    # A histogram per byte position is much cheaper than unpacking all 64 bits of every hash.
    bin_offsets = text_indices * 256
    histograms = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        for byte in np.frombuffer(hashes, np.uint8).reshape(-1, 8).T
    ]
    votes = np.hstack([histogram @ _BIT_VOTES_BY_BYTE for histogram in histograms])
    return np.packbits(votes > 0, axis=1, bitorder="little").view(np.int64).ravel()


def find_spanning_edges(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Return edges (``one``, ``other``) spanning each connected component of matching fingerprints.

    The input fingerprints must be distinct. Each task emits a spanning forest of its input to
    avoid listing every pair in a dense group.
    """
    prepare_workers(fingerprints.sparkSession)

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells, values in _rebatch_by_cell(batches):
            yield _build_spanning_forest(cells, values, settings)

    cells = (
        _cells(fingerprints, settings).repartition("cell").sortWithinPartitions("cell")
    )
    return cells.mapInArrow(find_partition_edges, "one long, other long")


def _shingles(words: TokenizedTexts, size: int) -> tuple[pa.StringArray, np.ndarray]:
    """Return all shingles, in no particular order, and the text index of each."""
    text_indices = words.owners()
    n_windows = max(len(words.values) - size + 1, 0)
    windows = pc.binary_join_element_wise(
        *(words.values[n : n + n_windows] for n in range(size)), " "
    )
    within_text = text_indices[:n_windows] == text_indices[size - 1 :]
    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < size))
    shingles = [
        windows.filter(within_text),
        pc.binary_join(words.lists.take(short_indices), " "),
    ]
    return pa.concat_arrays(shingles), np.concatenate(
        [text_indices[:n_windows][within_text], short_indices]
    )


def _assign_duplicate_groups(
    docs: DataFrame, settings: SimHash, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``id``, text ``digest``, ``fingerprint`` and canonical row (``first``)."""

    def fingerprint_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(compute_fingerprints(texts, settings.shingle_words))

    hashed_docs = materialize(
        docs.select(
            col(id_col).alias("id"),
            xxhash64(col(text_col).cast("string")).alias("digest"),
            map_texts(docs.sparkSession, text_col, fingerprint_batch, "long").alias(
                "fingerprint"
            ),
        )
    )
    sort_key = struct(col("id").isNull().alias("lacks_id"), "id", "digest")
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    edges = find_spanning_edges(fingerprints.select("fingerprint"), settings)
    components = connected_components(edges, "one", "other")
    members = materialize(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_rows = members.groupBy("component").agg(F.min("first").alias("first"))
    canonical_lookup = lookup(
        members.drop("first"), canonical_rows, ["component"], few_keys=True
    ).drop("component")
    return lookup(
        hashed_docs, materialize(canonical_lookup), ["fingerprint"], few_keys=True
    ).withColumns(
        {
            "has_duplicates": col("first").isNotNull(),
            "first": coalesce("first", sort_key),
        }
    )


def _bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two matching fingerprints agree under at least one."""
    target_bits = math.log2(max(n_fingerprints / EXPECTED_BUCKET_ROWS, 1))
    block_counts = range(max_distance + 1, min(max_distance + 4, BITS) + 1)
    sufficient_counts = (
        n for n in block_counts if BITS * (n - max_distance) / n >= target_bits
    )
    n_blocks = next(sufficient_counts, block_counts[-1])
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _cells(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Assign fingerprints to cells of bounded size so that every matching pair shares a cell.

    To limit skew, an oversized bucket is split into tiles, and each pair of tiles forms a cell.
    """
    masks = _bucket_masks(fingerprints.count(), settings.max_distance)
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = fingerprints.select(
        "fingerprint", explode(F.array(*bucket_keys)).alias("bucket")
    )
    tile_counts = bucketed.groupBy("bucket").agg(
        ceil(F.count("*") / settings.tile_rows).alias("tiles")
    )
    skewed_buckets = materialize(tile_counts.filter(col("tiles") > 2))
    tile_id = pmod(xxhash64("fingerprint"), col("tiles"))
    other_tile_ids = array_remove(sequence(lit(0), col("tiles") - 1), tile_id)
    tiled = lookup(bucketed, skewed_buckets, ["bucket"], few_keys=True).select(
        "fingerprint",
        "bucket",
        tile_id.alias("own"),
        explode_outer(other_tile_ids).alias("other"),
    )
    cell_key = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    return tiled.select(cell_key.alias("cell"), "fingerprint")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by cell so that no cell crosses a batch boundary."""
    buffered = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [buffered, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, buffered = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield buffered


def _build_spanning_forest(
    cells: np.ndarray, fingerprints: np.ndarray, settings: SimHash
) -> pa.RecordBatch:
    """Find matches within each cell and link each fingerprint to the lowest in its component."""
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    bits = distinct.view(np.uint64)
    max_distance = settings.max_distance
    pivots = np.array(
        [xxh64_intdigest(b"pivot", n) for n in range(settings.pivots)], np.uint64
    )
    pivot_distances = np.bitwise_count(pivots[:, None] ^ bits).astype(np.int8)

    # Sort each cell by distance to the first pivot, so a row's candidates directly follow it.
    order = np.lexsort((pivot_distances[0, nodes], cells))
    cells, nodes = cells[order], nodes[order]
    first_distances = pivot_distances[0, nodes]
    roots = np.arange(len(distinct))
    rows = np.arange(len(nodes))
    for offset in count(1):
        rows = rows[rows + offset < len(nodes)]
        in_range = (
            first_distances[rows + offset] - first_distances[rows] <= max_distance
        )
        rows = rows[in_range & (cells[rows + offset] == cells[rows])]
        if not len(rows):
            break
        pairs = np.array([nodes[rows], nodes[rows + offset]])
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        for start in range(1, settings.pivots, _PIVOTS_PER_PASS):
            chunk = pivot_distances[start : start + _PIVOTS_PER_PASS]
            differences = chunk.take(pairs[0], axis=1) - chunk.take(pairs[1], axis=1)
            pairs = pairs[:, np.abs(differences).max(axis=0) <= max_distance]
        roots = _union_sets(
            roots,
            pairs[:, np.bitwise_count(bits[pairs[0]] ^ bits[pairs[1]]) <= max_distance],
        )
    has_parent = roots != np.arange(len(distinct))
    return pa.record_batch(
        {"one": distinct[has_parent], "other": distinct[roots[has_parent]]}
    )


def _union_sets(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Union each pair's sets. On entry and exit, every node points to its set's lowest node."""
    while (is_disjoint := roots[pairs[0]] != roots[pairs[1]]).any():
        pairs = pairs[:, is_disjoint]
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
