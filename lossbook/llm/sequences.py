"""Token n-grams: string encoding, Bloom filter pruning and frequency counting."""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    bitmap_construct_agg,
    col,
    explode,
    floor,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    xxhash64,
)

from lossbook.llm.parcels import (
    pack_numbers,
    pack_sequences,
    unpack_numbers,
    unpack_sequences,
)
from lossbook.llm.text import (
    TokenizedTexts,
    dictionary_encode,
    counts_to_offsets,
    counts_to_parent_indices,
    pieces,
)
from lossbook.runtime.scratch import materialize

# Boundary tokens for each text, and the delimiter between n-gram tokens. They cannot collide with
# words, which are never empty and contain no whitespace.
START, END, SEPARATOR = "\n", "", "\t"
# Longer words are replaced by their digest to bound the size of an n-gram.
MAX_LITERAL_WORD_BYTES = 64
# An undersized Bloom filter has more false positives, which costs time but does not affect results.
MAX_FILTER_BLOCKS = 4096
# Approximate maximum number of n-grams per aggregation group.
GROUP_SEQUENCES = 500_000
CHUNK_BYTES = 1024 * 1024

# The size of Spark's bitmaps in 64-bit cells, and the seed of its xxhash64.
_BLOCK_CELLS, _SEED = 512, 42
_ROTATION = 7


def lower_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts into ASCII-lowercased words, replacing long words with their digest.

    Digests are prefixed with a space so they cannot collide with real words.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    is_long = pc.greater(pc.binary_length(words.values), MAX_LITERAL_WORD_BYTES)
    if is_long.true_count:
        long_words = words.values.filter(is_long).cast(pa.binary()).to_pylist()
        digests = pa.array([f" {sha256(word).hexdigest()}" for word in long_words])
        words.values = pc.replace_with_mask(words.values, is_long, digests)
    return words


def token_hashes(tokens: pa.StringArray) -> np.ndarray:
    """Hash each token, matching Spark's ``xxhash64`` bit for bit."""
    token_bytes = tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, token_bytes, repeat(_SEED)), np.uint64
    )


class Tokens:
    """The flattened tokens of a batch of texts, each text wrapped in ``START`` and ``END``.

    ``counts`` holds the token count of each text, and ``owners`` the text index of each token.
    ``numbers`` are indices into the vocabulary ``names``, whose hashes are in ``name_hashes``.
    """

    def __init__(self, texts: pa.StringArray) -> None:
        words = lower_words(texts)
        word_ids, vocab = dictionary_encode(words.values)
        self.counts = words.counts + 2
        self.owners = counts_to_parent_indices(self.counts)
        self.names = pa.concat_arrays([pa.array([START, END]), vocab])
        self.numbers = np.ones(len(self.owners), np.int32)
        self.numbers[counts_to_offsets(self.counts)[:-1]] = 0
        self.numbers[np.arange(len(word_ids)) + 2 * words.owners() + 1] = word_ids + 2
        self.name_hashes = token_hashes(self.names)
        self._hashes = self.name_hashes[self.numbers]

    def hashes(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` tokens, including those that cross text boundaries."""
        hashes = self._hashes
        for offset in range(1, length):
            prefix = hashes[:-1]
            hashes = (prefix << _ROTATION | prefix >> (64 - _ROTATION)) ^ self._hashes[
                offset:
            ]
        return hashes

    def starts(self, mask: np.ndarray, length: int) -> np.ndarray:
        """Return the start positions in ``mask`` whose ``length`` tokens lie within one text."""
        starts = np.flatnonzero(mask)
        return starts[self.owners[starts] == self.owners[starts + length - 1]]

    def spelt(self, starts: np.ndarray, length: int) -> pa.StringArray:
        """Return the n-grams of ``length`` tokens at ``starts`` as delimited strings."""
        tokens = [
            self.names.take(self.numbers[starts + offset]) for offset in range(length)
        ]
        return (
            pc.binary_join_element_wise(*tokens, SEPARATOR) if tokens[1:] else tokens[0]
        )


def hash_sequence(sequence_col: str) -> Column:
    """Hash a column of delimited n-gram strings, matching ``Tokens.hashes`` bit for bit."""

    def update_hash(acc: Column, token: Column) -> Column:
        high_bits = shiftrightunsigned(acc, 64 - _ROTATION)
        return (
            shiftleft(acc, _ROTATION).bitwiseOR(high_bits).bitwiseXOR(xxhash64(token))
        )

    return aggregate(split(sequence_col, SEPARATOR), lit(0).cast("long"), update_hash)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over a table's n-grams, with false positives but no false negatives.

    Each hash selects one of the 64-bit ``cells`` and two bits within it.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, ngrams_df: DataFrame, n_tokens: int) -> "Sieve":
        """Build a filter from the ``sequence`` column, sized for a corpus of ``n_tokens`` tokens."""
        n_blocks = min(MAX_FILTER_BLOCKS, n_tokens // (4 * _BLOCK_CELLS) + 1)
        hash_col = col("hash")
        cell = shiftrightunsigned(hash_col, 12) % (n_blocks * _BLOCK_CELLS)
        bits = array(hash_col.bitwiseAND(63), shiftright(hash_col, 6).bitwiseAND(63))
        bitmaps_df = (
            ngrams_df.select(hash_sequence("sequence").alias("hash"))
            .withColumn("block", floor(cell / _BLOCK_CELLS))
            .repartition("block")
            .withColumn("bit", explode(bits))
            .groupBy("block")
            .agg(bitmap_construct_agg(64 * (cell % _BLOCK_CELLS) + col("bit")))
        )
        cells = np.zeros((n_blocks, _BLOCK_CELLS), np.uint64)
        for block, bitmap in bitmaps_df.collect():
            cells[block] = np.frombuffer(bitmap, "<u8")
        return cls(cells.ravel())

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes whose n-gram might be in the table."""
        cells = self.cells[(hashes >> 12).view(np.int64) % len(self.cells)]
        return ((cells >> (hashes & 63)) & (cells >> (hashes >> 6 & 63)) & 1).astype(
            bool
        )


def frequent_sequences(
    texts_df: DataFrame,
    lower_order_df: DataFrame,
    length: int,
    min_count: int,
    n_tokens: int,
) -> DataFrame:
    """Return each ``sequence`` of ``length`` tokens with a ``count`` of at least ``min_count``.

    ``lower_order_df`` holds the frequent (n-1)-grams, and ``n_tokens`` is the corpus token count.
    Counts are pre-aggregated before the shuffle so that common n-grams do not cause skew, and are
    shuffled as one packed row per group.
    """
    spark = texts_df.sparkSession
    broadcast_filter = spark.sparkContext.broadcast(Sieve.of(lower_order_df, n_tokens))
    n_groups = max(
        8 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        n_tokens // GROUP_SEQUENCES,
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for chunk in pieces(batch["text"], CHUNK_BYTES):
                yield _packed_counts(
                    Tokens(chunk), broadcast_filter.value, length, n_groups
                )
        # The Python worker outlives the task and would otherwise retain memory needed elsewhere.
        pa.default_memory_pool().release_unused()

    def merge_and_filter(group: pa.Table) -> pa.Table:
        return _sum_counts(group).filter(pc.field("count") >= min_count)

    packed_df = texts_df.mapInArrow(
        count_partition, "group long, sequences binary, counts binary"
    )
    counts_df = packed_df.groupBy("group").applyInArrow(
        merge_and_filter, "sequence string, count long"
    )
    frequent_df = materialize(counts_df)
    broadcast_filter.destroy()
    return frequent_df


def _packed_counts(
    tokens: Tokens, bloom_filter: Sieve, length: int, n_groups: int
) -> pa.RecordBatch:
    """Count candidate n-grams and pack them into one row per hash group.

    Uses Apriori pruning: an n-gram can be frequent only if both of its (n-1)-grams are frequent.
    """
    maybe_frequent = bloom_filter.passes(tokens.hashes(length - 1))
    starts = tokens.starts(maybe_frequent[:-1] & maybe_frequent[1:], length)
    ngram_ids, ngrams = dictionary_encode(tokens.spelt(starts, length))
    group_ids = np.empty(len(ngrams), np.int64)
    group_ids[ngram_ids] = (tokens.hashes(length)[starts] >> 32) % n_groups
    order = np.argsort(group_ids)
    nonempty_groups, group_sizes = np.unique(group_ids, return_counts=True)
    return pa.record_batch(
        {
            "group": nonempty_groups,
            "sequences": pack_sequences(ngrams.take(order), group_sizes),
            "counts": pack_numbers(np.bincount(ngram_ids)[order], group_sizes),
        }
    )


def _sum_counts(group: pa.Table) -> pa.Table:
    ngram_ids, ngrams = dictionary_encode(unpack_sequences(group["sequences"]))
    counts = np.bincount(ngram_ids, unpack_numbers(group["counts"]))
    return pa.table({"sequence": ngrams, "count": counts.astype(np.int64)})
