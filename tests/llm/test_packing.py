"""Test best-fit packing into sequences of several lengths."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

from lossbook.llm.packing import (
    DEFAULT_COSTS,
    best_fit,
    pack,
    pack_documents,
    pack_tokens,
)
from lossbook.llm.queries import packed_sequences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)

COSTS = {4: 6, 8: 10, 16: 18}
ITEMS_SCHEMA = "doc_id long, n_tokens long"


def assert_valid_packing(rows, doc_lengths, costs):
    """Assert that each token is packed once and sequences are contiguous with minimal capacity."""
    max_capacity = max(costs)
    expected_chunks = [
        (n, start, min(max_capacity, length - start))
        for n, length in doc_lengths
        for start in range(0, max(length, 1), max_capacity)
    ]
    assert Counter(
        (row.doc_id, row.doc_offset, row.n_tokens) for row in rows
    ) == Counter(expected_chunks)
    sequences = defaultdict(list)
    for row in rows:
        assert (row.sequence_id is None) == (row.n_tokens == 0)
        sequences[row.sequence_id].append(
            (row.sequence_offset, row.n_tokens, row.capacity)
        )
    sequences.pop(None, None)
    for chunks in sequences.values():
        offsets, sizes, capacities = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(sizes[:-1]))
        assert set(capacities) == {min(size for size in costs if size >= sum(sizes))}


def test_assigns_chunk_to_best_fitting_sequence_of_any_capacity():
    sequence_ids, offsets, capacities = best_fit([12, 7, 7, 2], COSTS)
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 7, 14])
    assert capacities.tolist() == [16, 16]


def test_costs_determine_new_sequence_capacity():
    assert best_fit([4] * 4, COSTS)[2].tolist() == [16]
    assert best_fit([4] * 4, {4: 6, 8: 10, 16: 30})[2].tolist() == [8, 8]
    assert best_fit([9, 4, 4], {4: 4, 8: 10, 16: 30})[2].tolist() == [16, 4]


def test_downsizes_underfilled_sequence():
    # The 7-token chunk opens a long sequence to leave room for the 6-token chunk,
    # which then fits the first sequence better.
    assert best_fit([10, 7, 6], COSTS)[2].tolist() == [16, 8]


def test_packs_edge_case_items_and_skewed_doc_id(spark):
    rng = random.Random(0)
    items = [(n, rng.randint(1, 40)) for n in range(500)] + [(7, 3)] * 6000
    items += [(None, 5), (None, 5), (600, 0), (601, None), (602, -3), (603, 32)]
    rows = pack(
        spark.createDataFrame(items, ITEMS_SCHEMA), COSTS, shard_pieces=200
    ).collect()
    assert_valid_packing(rows, [(n, max(length or 0, 0)) for n, length in items], COSTS)
    n_shards = -(-len(rows) // 200)
    assert (
        max(
            Counter(row.sequence_id % n_shards for row in rows if row.n_tokens).values()
        )
        < 400
    )


def test_packing_is_independent_of_partitioning(spark):
    items_df = spark.createDataFrame([(n, n % 9) for n in range(300)], ITEMS_SCHEMA)
    expected, actual = (
        pack(items_df.repartition(n), COSTS, shard_pieces=50).collect() for n in (1, 5)
    )
    assert Counter(expected) == Counter(actual)


def test_packs_edge_case_texts_and_empty_input(spark):
    rows = pack_documents(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    ).collect()
    assert_valid_packing(
        rows,
        [(n, len(split_words(text))) for n, text in enumerate(EDGE_CASE_TEXTS)],
        DEFAULT_COSTS,
    )
    assert pack_documents(documents(spark, [])).collect() == []


def test_sample_documents_need_under_one_percent_padding(spark, sample_dir):
    rows = packed_sequences(spark, sample_dir).collect()
    docs = read_parquet_rows(sample_dir, "documents")
    assert_valid_packing(
        rows,
        [(doc["doc_id"], len(split_words(doc["text"]))) for doc in docs],
        DEFAULT_COSTS,
    )
    total_capacity = sum({row.sequence_id: row.capacity or 0 for row in rows}.values())
    assert sum(row.n_tokens for row in rows) > 0.99 * total_capacity


def test_packed_sequences_preserve_all_tokens(spark, as_if_large):
    rng = random.Random(0)
    token_rows = [(n, rng.choices(range(100), k=rng.randint(1, 40))) for n in range(50)]
    token_rows += [
        (60, None),
        (61, []),
        (None, [1, 2]),
        (62, [3]),
        (62, [3]),
        (62, [4, 5]),
    ]
    token_rows += [(63, list(range(5000)))]
    tokens_df = with_conflicting_columns(
        spark.createDataFrame(token_rows, "doc_id long, tokens array<int>")
    )
    chunk_counts = Counter()
    for row in pack_tokens(tokens_df, COSTS, pad_id=-1, ids_col="tokens").collect():
        n_tokens = sum(chunk.n_tokens for chunk in row.pieces)
        assert (
            len(row.ids)
            == row.capacity
            == min(size for size in COSTS if size >= n_tokens)
        )
        assert set(row.ids[n_tokens:]) <= {-1}
        for start, doc_id, offset, length in row.pieces:
            chunk_counts[doc_id, offset, *row.ids[start : start + length]] += 1
    assert chunk_counts == Counter(
        (n, start, *ids[start : start + 16])
        for n, ids in token_rows
        for start in range(0, len(ids or []), 16)
    )
    assert pack_tokens(tokens_df.limit(0), ids_col="tokens").collect() == []
