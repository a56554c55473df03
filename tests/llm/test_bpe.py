"""Tests comparing prefix encoding with naive pairwise BPE and the tokenizers library."""

import hashlib
import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from lossbook.llm import prefix_bpe
from lossbook.llm.bpe import Tokenizer, Vocabulary
from lossbook.llm.prefix_bpe import PrefixEncoder
from lossbook.llm.queries import TOKENIZER_FILE, token_digests
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(TOKENIZER_PATH)
VOCABULARY = Vocabulary(TOKENIZER_PATH)
TOKENIZER_EDGE_CASES = [
    "It's DON'T we'll ''s 'salt 3.14 1000 a</w>b",
    "x<|endoftext|>y <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul ǅ ß e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a ½ Ⅷ ٣ a×b",
    "a\N{ZERO WIDTH SPACE}b\N{EM SPACE}c\N{MONGOLIAN VOWEL SEPARATOR}d\N{LINE SEPARATOR}e",
    " ".join(f"{chr(n)} a{chr(n)}b" for n in range(0x300)),
]


def library_result(text):
    ids = REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids
    return ids, REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("seed", range(30))
def test_prefix_encoder_matches_naive_bpe_on_random_merge_tables(seed, monkeypatch):
    rng, merges = random.Random(seed), {}
    while len(merges) < 25:
        pair = tuple(rng.randrange(rng.randint(2, 2 + len(merges))) for _ in range(2))
        merges.setdefault(pair, 2 + len(merges))
    expected = {}
    for _ in range(60):
        tokens = rng.choices([0, 1], [1, seed % 4 + 1], k=rng.randint(0, 24))
        word = "".join(map(chr, tokens))
        while candidates := [
            (merges[pair], i)
            for i, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]:
            token, position = min(candidates)
            tokens[position : position + 2] = [token]
        expected[word] = tokens
    monkeypatch.setattr(prefix_bpe, "_MAX_REMEMBERED", 20 * seed)
    words = sorted(expected)
    assert list(PrefixEncoder(2, merges).encode_all(words)) == [
        expected[word] for word in words
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(texts):
    ids = VOCABULARY.encode(pa.array(texts))
    actual = zip(ids.to_pylist(), VOCABULARY.decode(ids).to_pylist())
    assert list(actual) == list(map(library_result, texts))


def test_tokenizer_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES, "twice", "twice"]
    docs = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    tokenizer = Tokenizer(spark, TOKENIZER_PATH)
    expected = list(map(library_result, texts))
    for result in (
        tokenizer.decode(tokenizer.encode(docs)),
        tokenizer.round_trip(docs),
    ):
        assert list(map(tuple, result.select("ids", "decoded").collect())) == expected
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []


def test_decode_skips_null_and_unknown_ids():
    ids = pa.array([[0, None, -1, 10**6, 1], None, []], pa.list_(pa.int32()))
    assert VOCABULARY.decode(ids).to_pylist() == ['! "', "", ""]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_digests_match_reference_on_sample_documents(spark, small_dir):
    def compute_digests(doc):
        ids, decoded = library_result(doc["text"])
        texts = " ".join(map(str, ids)), decoded
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = map(compute_digests, read_parquet_rows(small_dir, "documents"))
    assert sorted(map(tuple, token_digests(spark, small_dir).collect())) == sorted(
        expected
    )
