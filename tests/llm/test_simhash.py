"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash

from lossbook.llm.queries import simhash_groups
from lossbook.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(hashes, max_distance):
    bits = np.array(hashes, np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def compute_component_ids(n_nodes, edges):
    component_ids = np.arange(n_nodes)
    endpoints = np.array(edges, int).reshape(-1, 2).T
    while (component_ids[endpoints[0]] != component_ids[endpoints[1]]).any():
        np.minimum.at(
            component_ids, endpoints.ravel(), component_ids[endpoints[::-1].ravel()]
        )
    return component_ids.tolist()


@pytest.mark.parametrize(
    "settings",
    [
        SimHash(),
        SimHash(tile_rows=16, pivots=3),
        SimHash(max_distance=14),
        SimHash(max_distance=1),
    ],
)
def test_spanning_edges_preserve_connectivity_in_chains_and_dense_groups(
    spark, configure, settings
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    rng = random.Random(0)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    hashes = [rng.getrandbits(64) for _ in range(300)]
    hashes += [
        flip_bits(value, settings.max_distance + n % 2)
        for n, value in enumerate(hashes)
    ]
    hashes += [flip_bits(hashes[0], rng.randint(1, 5)) for _ in range(500)]
    for _ in range(100):
        hashes.append(flip_bits(hashes[-1], settings.max_distance))
    hashes = sorted(set(hashes))
    signed_hashes = np.array(hashes, np.uint64).view(np.int64).tolist()
    edges = find_spanning_edges(
        spark.createDataFrame(zip(signed_hashes), "fingerprint long"), settings
    ).collect()
    node_ids = {value: n for n, value in enumerate(signed_hashes)}
    actual = compute_component_ids(
        len(hashes), [(node_ids[src], node_ids[dst]) for src, dst in edges]
    )
    assert actual == compute_component_ids(
        len(hashes), find_pairs_within_distance(hashes, settings.max_distance)
    )


def test_groups_edge_case_rows(spark, as_if_large):
    article = prose(5, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        article,
        f"{article} The end.",
        article,
        article,
        article,
        "alone",
    ]
    ids = [*range(len(texts) - 3), 14, None, None]
    expected_groups = [0, 0, 0, 3, 4, 5, 6, 7, 8, 9, 10, 4, 12, 12, 12, 12, 12, None]
    result = near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts, ids))
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert sorted(actual, key=str) == sorted(
        zip(ids, map(fingerprint, texts), expected_groups), key=str
    )


def test_deduplication_keeps_one_intact_row_per_group(spark):
    rows = [
        (3, "a b"),
        (1, "A  B"),
        (1, "A  B"),
        (None, "a b"),
        (None, "c d"),
        (None, "c d"),
    ]
    rows += [(3, "its own text"), (7, None), (8, "")]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert len(deduplicated) == 4 and set(deduplicated) <= set(docs_df.collect())
    assert {row[:2] for row in deduplicated} == {
        (1, "A  B"),
        (None, "c d"),
        (3, "its own text"),
        (7, None),
    }


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    ids, texts = zip(
        *sorted(
            (doc["doc_id"], doc["text"])
            for doc in read_parquet_rows(sample_dir, "documents")
        )
    )
    hashes = list(map(fingerprint, texts))
    component_ids = compute_component_ids(
        len(ids), find_pairs_within_distance(hashes, 4)
    )
    expected = [
        (n, f"{value:016x}", ids[root])
        for n, value, root in zip(ids, hashes, component_ids)
    ]
    assert sorted(map(tuple, simhash_groups(spark, sample_dir).collect())) == expected
