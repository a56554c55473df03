"""Pack documents into training sequences of several allowed lengths.

A document is split into chunks only if it exceeds the maximum sequence length. Chunks are packed
using best-fit decreasing across open sequences of all lengths. When none has room, a new sequence
is opened at the length with the lowest estimated cost per token. Finally, each sequence is resized
to the cheapest length that fits its contents.

Chunks are hash-partitioned into shards of bounded size, which are packed independently. This wastes
about one partially filled sequence per shard.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lossbook.llm.text import TokenizedTexts
from lossbook.llm.workers import map_texts, prepare_workers
from lossbook.operators.skew import find_hot_keys
from lossbook.runtime.scratch import materialize

# Cost of a sequence of each length, in token equivalents: a fixed overhead, a linear term for the
# tokens, and a quadratic term for attention.
DEFAULT_COSTS = {
    size: 128 + size + size**2 / 32768 for size in (512, 1024, 2048, 4096, 8192)
}

_PLACEMENT = ("sequence_id", "sequence_offset", "capacity")


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run ``pack`` on whole texts, using word counts as token counts. Null texts have 0 tokens."""

    def count_words(texts: pa.StringArray) -> pa.Array:
        return pa.array(TokenizedTexts(texts).counts)

    word_count = map_texts(docs.sparkSession, text_col, count_words, "long")
    return pack(docs.select(id_col, word_count.alias("n_tokens")), costs, id_col=id_col)


def pack(
    items: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    *,
    shard_pieces: int = 4096,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
) -> DataFrame:
    """Assign every item's tokens to sequences. ``costs`` maps each allowed length to its cost.

    Each output row is a chunk of ``n_tokens`` tokens starting at ``doc_offset`` in an item, placed
    at ``sequence_offset`` in sequence ``sequence_id``, whose length is ``capacity``.

    An item with a null or non-positive length yields one row with 0 tokens and no sequence.
    Duplicate rows and null ids are packed like any others. Chunks of equal length are ordered by
    id, so with unique ids the result does not depend on the partitioning. Other columns are
    ignored.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0 or shard_pieces < 1:
        raise ValueError("lengths, their costs and shard_pieces must be positive")
    prepare_workers(items.sparkSession)
    chunks = materialize(_split_into_chunks(items, max(costs), id_col, length_col))
    num_shards = max(1, math.ceil(chunks.count() / shard_pieces))
    hot_keys = find_hot_keys(chunks, ["id"])
    salt = (
        when(hot_keys.contain(["id"]), col("serial"))
        if hot_keys
        else lit(None).cast("long")
    )
    shard_id = pmod(xxhash64("id", "doc_offset", salt), lit(num_shards))
    sharded_chunks = chunks.select(
        "id", "doc_offset", "n_tokens", shard_id.alias("shard")
    )
    schema = sharded_chunks.withColumns(
        dict.fromkeys(_PLACEMENT, lit(None).cast("long"))
    ).schema
    cost_by_capacity = dict(costs)

    def pack_shard(rows: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("id", "ascending"),
            ("doc_offset", "ascending"),
        ]
        rows = rows.sort_by(sort_keys)
        lengths = [length for length in rows["n_tokens"].to_pylist() if length]
        sequence_ids, offsets, capacities = best_fit(lengths, cost_by_capacity)
        columns = (
            sequence_ids * num_shards + rows["shard"][0].as_py(),
            offsets,
            capacities[sequence_ids],
        )
        null_padding = pa.nulls(len(rows) - len(lengths), pa.int64())
        for name, values in zip(_PLACEMENT, columns):
            rows = rows.append_column(
                name, pa.concat_arrays([pa.array(values), null_padding])
            )
        return rows

    packed = sharded_chunks.groupBy("shard").applyInArrow(pack_shard, schema)
    return packed.drop("shard").withColumnRenamed("id", id_col)


def pack_tokens(
    encoded: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    *,
    pad_id: int = 0,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Run ``pack`` on lists of token ids and return the assembled sequences, one per row.

    A sequence's ``ids`` are padded to its ``capacity`` with ``pad_id``. Its ``pieces`` list each
    chunk's document and position, in order, so that a trainer can mask cross-document attention.

    Null and empty lists are dropped. Duplicate rows and null ids are packed like any others, and
    chunks of equal length are placed in input order. Other columns are ignored. Tokens are shuffled
    by chunk, so a long document does not overload a single task.
    """
    indexed_docs = encoded.select(
        monotonically_increasing_id(), col(id_col), col(ids_col)
    )
    docs = materialize(indexed_docs.toDF("row", "id", "ids"))
    token_counts = docs.select("row", array_size("ids").alias("n_tokens"))
    placements = pack(token_counts.filter(col("n_tokens") > 0), costs, id_col="row")
    max_length = max(costs)
    chunks = transform(
        _chunk_offsets(array_size("ids"), max_length),
        lambda start: struct(
            start.alias("doc_offset"),
            F.slice("ids", start + 1, max_length).alias("ids"),
        ),
    )
    placed_chunks = docs.select("row", "id", inline(chunks)).join(
        placements, ["row", "doc_offset"]
    )
    chunk_metadata = struct(
        "sequence_offset", col("id").alias(id_col), "doc_offset", "n_tokens"
    )
    sorted_chunks = sort_array(
        collect_list(struct(chunk_metadata.alias("piece"), "ids"))
    )
    sequences = placed_chunks.groupBy("sequence_id", "capacity").agg(
        sorted_chunks.alias("parts")
    )
    tokens = flatten("parts.ids")
    padding = array_repeat(lit(pad_id), (col("capacity") - F.size(tokens)).cast("int"))
    output_columns = {"ids": concat(tokens, padding), "pieces": col("parts.piece")}
    return sequences.withColumns(output_columns).drop("parts")


def best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run best-fit bin packing on chunk lengths, which must be in descending order.

    Return each chunk's sequence id, each chunk's offset, and each sequence's capacity.
    """
    ascending_lengths = lengths[::-1]
    prefix_sums = [0, *accumulate(ascending_lengths)]

    def estimate_cost_per_token(
        capacity: int, length: int, num_remaining: int
    ) -> float:
        num_candidates = min(
            bisect_right(ascending_lengths, capacity - length), num_remaining
        )
        return costs[capacity] / min(capacity, length + prefix_sums[num_candidates])

    open_sequences: list[tuple[int, int]] = []
    used_tokens: list[int] = []
    sequence_ids, offsets = [], []
    for num_processed, length in enumerate(lengths, start=1):
        if (best_index := bisect_left(open_sequences, (length, 0))) < len(
            open_sequences
        ):
            free_space, sequence_id = open_sequences.pop(best_index)
        else:
            valid_capacities = [capacity for capacity in costs if capacity >= length]
            unit_costs = [
                estimate_cost_per_token(capacity, length, len(lengths) - num_processed)
                for capacity in valid_capacities
            ]
            free_space = min(zip(unit_costs, valid_capacities))[1]
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += length
        if free_space > length:
            insort(open_sequences, (free_space - length, sequence_id))
    capacities = [
        min((cost, size) for size, cost in costs.items() if size >= n)[1]
        for n in used_tokens
    ]
    return tuple(
        np.array(values, np.int64) for values in (sequence_ids, offsets, capacities)
    )


def _chunk_offsets(length: Column, max_length: int) -> Column:
    return sequence(lit(0), greatest(length - 1, lit(0)), lit(max_length))


def _split_into_chunks(
    items: DataFrame, max_length: int, id_col: str, length_col: str
) -> DataFrame:
    length = greatest(col(length_col).cast("long"), lit(0))
    item_lengths = items.select(col(id_col).alias("id"), length.alias("length"))
    offsets = _chunk_offsets(col("length"), max_length)
    return item_lengths.select("*", explode(offsets).alias("doc_offset")).select(
        "id",
        "doc_offset",
        least(col("length") - col("doc_offset"), lit(max_length)).alias("n_tokens"),
        monotonically_increasing_id().alias("serial"),
    )
