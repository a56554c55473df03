"""Test the probabilistic suffix tree against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from lossbook.llm import language_model, sequences
from lossbook.llm.language_model import fit_language_model, score_texts
from lossbook.llm.queries import language_model_scores
from lossbook.llm.sequences import SEPARATOR, START
from lossbook.llm.suffix_tree import SmoothingConfig
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.work import measured


def tokenize(text):
    return [*split_words(ascii_lower(text)), ""]


def patterned(seed):
    """Generate random letters where "a b" is always followed by "c" and "d b" by "e"."""
    rng, words = random.Random(seed), []
    for _ in range(80):
        words.append(
            {("a", "b"): "c", ("d", "b"): "e"}.get(tuple(words[-2:]))
            or rng.choice("abcde")
        )
    return " ".join(words)


def build_reference_scorer(texts, max_context, min_count, smoothing=SmoothingConfig()):
    next_counts = defaultdict(Counter)
    for tokens in ([None, *tokenize(text)] for text in texts):
        for n in range(1, len(tokens)):
            for start in range(max(0, n - max_context), n + 1):
                next_counts[tuple(tokens[start:n])][tokens[n]] += 1
    root = next_counts[()]
    root_total = root.total() + 0.5 * (len(root) + 1)

    @cache
    def compute_state(context):
        total = next_counts[context].total()
        prior = smoothing.prior_tokens
        counts = {
            token: n for token, n in next_counts[context].items() if n >= min_count
        }
        parent_probs = {token: compute_prob(context[1:], token) for token in counts}
        probs = {
            t: (n - smoothing.discount + prior * parent_probs[t]) / (total + prior)
            for t, n in counts.items()
        }
        remaining_mass = 1 - sum(probs.values())
        backoff = remaining_mass / (1 - sum(parent_probs.values()))
        kl_div = sum(
            p * math.log(p / parent_probs[t]) for t, p in probs.items()
        ) + remaining_mass * math.log(backoff)
        return (
            (probs, backoff)
            if total * kl_div > smoothing.divergence * len(probs)
            else ({}, 1)
        )

    def compute_prob(context, token):
        if not context:
            return (root[token] + 0.5) / root_total
        probs, backoff = compute_state(context)
        return probs.get(token) or backoff * compute_prob(context[1:], token)

    def score(text):
        tokens = [None, *tokenize(text)]
        ngrams = [
            (tuple(tokens[max(0, n - max_context) : n]), tokens[n])
            for n in range(1, len(tokens))
        ]
        base_score = sum(math.log10(compute_prob((), token)) for _, token in ngrams)
        n_known = sum(token in root for _, token in ngrams)
        return (
            len(ngrams),
            n_known,
            base_score,
            sum(math.log10(compute_prob(*ngram)) for ngram in ngrams),
        )

    return score


def test_edge_case_scores_match_reference(spark, as_if_large):
    truncated_texts = [text and text[:20_000] for text in EDGE_CASE_TEXTS]
    train_texts = [
        *truncated_texts,
        *map(patterned, range(40)),
        *["a much copied line of text"] * 12,
    ]
    eval_texts = [
        *EDGE_CASE_TEXTS,
        *map(patterned, range(38, 44)),
        "A much copied UNSEEN line of",
        "twice",
        "twice",
    ]
    ids = [None, None, *range(len(eval_texts) - 4), 99, 99]
    model = fit_language_model(with_conflicting_columns(documents(spark, train_texts)))
    result = score_texts(
        with_conflicting_columns(documents(spark, eval_texts, ids)), model
    )
    reference = build_reference_scorer(train_texts, 3, 5)
    assert_same_rows(
        result.collect(), [(n, *reference(text)) for n, text in zip(ids, eval_texts)]
    )


def test_supports_long_word_contexts_and_salts_skewed_unseen_words(spark, as_if_large):
    long_word = "x" * 100
    train_texts = [f"{patterned(n)} {long_word}" for n in range(10)]
    eval_texts = [f"{patterned(n)} {f'unseen {long_word} ' * 200}" for n in range(40)]
    result = score_texts(
        documents(spark, eval_texts), fit_language_model(documents(spark, train_texts))
    )
    assert "_salt" in result._jdf.queryExecution().optimizedPlan().toString()
    reference = build_reference_scorer(train_texts, 3, 5)
    assert_same_rows(
        result.collect(), [(n, *reference(text)) for n, text in enumerate(eval_texts)]
    )


def test_prunes_uninformative_contexts_and_probabilities_sum_to_one(spark):
    model = fit_language_model(documents(spark, list(map(patterned, range(300)))))
    states, ngrams = (
        {tuple(row.sequence.split(SEPARATOR)): row for row in table.collect()}
        for table in (model.tree.contexts, model.tree.sequences)
    )
    contexts = {
        tokens for tokens, row in states.items() if len(tokens) == 2 and row.retained
    }
    assert {("a", "b"), ("d", "b")} <= contexts and sum(
        last != "b" for _, last in contexts
    ) <= 1
    assert (
        np.mean([row.retained for tokens, row in states.items() if len(tokens) == 3])
        < 0.05
    )

    def compute_prob(context, token, count):
        suffixes = [context[n:] for n in range(len(context))]
        log_terms = [
            states[suffix].log_backoff for suffix in suffixes if suffix in states
        ]
        log_terms += [
            ngrams[*suffix, token].log_gain
            for suffix in suffixes
            if (*suffix, token) in ngrams
        ]
        return (
            (count + 0.5)
            / (model.tokens + 0.5 * (model.distinct_tokens + 1))
            * 10 ** sum(log_terms)
        )

    counts = [("unseen", 0), *model.vocabulary.collect()]
    for context in ("", "b", "ab", "cdb", "eee"):
        assert sum(
            compute_prob((START, *context), *entry) for entry in counts
        ) == pytest.approx(1)


def test_retains_contexts_at_min_count_in_large_corpus(spark):
    passage = "seven quiet herons crossed the marsh"
    train_texts = [*["x " * 100_000] * 30, *[passage] * 5, *["only four times"] * 4]
    model = fit_language_model(documents(spark, train_texts))
    result = score_texts(documents(spark, [passage]), model)
    assert_same_rows(
        result.collect(), [(0, *build_reference_scorer(train_texts, 3, 5)(passage))]
    )
    retained_contexts = {
        row.sequence for row in model.tree.contexts.filter("retained").collect()
    }
    assert set(passage.split()) <= retained_contexts and "four" not in retained_contexts


def test_scores_are_independent_of_broadcast_size(spark, as_if_large, monkeypatch):
    pass_all_filter = sequences.Sieve(~np.zeros(1, np.uint64))
    monkeypatch.setattr(sequences.Sieve, "of", lambda table, tokens: pass_all_filter)
    monkeypatch.setattr(language_model, "HEAD_ENTRIES", 3)
    train_texts = [
        *map(patterned, range(40)),
        *[None, "a much copied line of text"] * 6,
    ]
    eval_texts = [*EDGE_CASE_TEXTS[:-1], *train_texts[-8:], patterned(99)]
    result = score_texts(
        documents(spark, eval_texts), fit_language_model(documents(spark, train_texts))
    )
    reference = build_reference_scorer(train_texts, 3, 5)
    assert_same_rows(
        result.collect(), [(n, *reference(text)) for n, text in enumerate(eval_texts)]
    )


def test_rare_sequences_are_not_shuffled_individually(
    spark, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(language_model, "HEAD_ENTRIES", 3)
    monkeypatch.setattr(language_model, "SHARD_ENTRIES", 10)
    monkeypatch.setattr(language_model, "QUESTIONS_AT_ONCE", 100)
    train_texts = list(map(patterned, range(40)))
    eval_texts = [f"{patterned(n)} unseen{n % 7} " * 10 for n in range(50)]
    model = fit_language_model(documents(spark, train_texts), max_context=1)
    with measured(spark, tmp_path) as metrics:
        result = score_texts(documents(spark, eval_texts), model).collect()
    reference = build_reference_scorer(train_texts, 1, 5)
    assert_same_rows(
        result, [(n, *reference(text)) for n, text in enumerate(eval_texts)]
    )
    assert sum(metrics.shuffles()) < 0.1 * sum(row.n_tokens for row in result)


def test_membership_filter_has_no_false_negatives(spark):
    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        " ".join("\xe9" * (n // 2) + "y" * (n % 2) for n in range(1, 70)),
    ]
    tokens = sequences.Tokens(pa.array(texts))
    ngrams = []
    hashes = []
    for length in range(1, 5):
        starts = tokens.starts(np.ones(len(tokens.hashes(length))), length)
        ngrams += tokens.spelt(starts, length).to_pylist()
        hashes.append(tokens.hashes(length)[starts])
    ngram_filter = sequences.Sieve.of(
        spark.createDataFrame(pa.table({"sequence": ngrams})), 10_000
    )
    assert ngram_filter.passes(np.concatenate(hashes)).all()
    assert ngram_filter.passes(tokens.hashes(5)).mean() < 0.1


def test_empty_input(spark):
    model = fit_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    assert tuple(score_texts(documents(spark, ["new words"]), model).first()) == (
        0,
        3,
        0,
        0.0,
        0.0,
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(sample_dir, "documents")
    }
    train_texts = {
        n: text for n, text in texts.items() if zlib.crc32(str(n).encode()) % 5 != 1
    }
    reference = build_reference_scorer(train_texts.values(), 0, 5)
    train_tokens = sum(len(tokenize(t)) for t in train_texts.values())
    result = language_model_scores(spark, sample_dir).collect()
    columns = (
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
    )
    expected = [
        (n, n not in train_texts, train_tokens, *reference(text)[:3])
        for n, text in texts.items()
    ]
    assert_same_rows([[row[name] for name in columns] for row in result], expected)
    assert np.mean([row.score > row.base_score for row in result if row.held_out]) > 0.8
