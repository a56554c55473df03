"""Test text quality signals, exact binomial bounds and cutoff calibration."""

import math
from collections import Counter

import pytest

from lossbook.llm.binomial import lower_tail, upper_bound
from lossbook.llm.quality_rules import (
    Guarantee,
    calibrate_cutoffs,
    apply_cutoffs,
    compute_signals,
)
from lossbook.llm.queries import quality_rule_verdicts
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeats = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * n_repeats > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 1), (0, 59), (3, 200), (40, 600), (590, 600)]
)
def test_binomial_lower_tail_is_exact(events, trials):
    terms = (
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k) for k in range(events + 1)
    )
    assert lower_tail(events, trials, 0.05) == pytest.approx(sum(terms), rel=1e-9)


def test_upper_bounds():
    assert upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100))
    assert upper_bound(5, 5, 0.05) == 1
    assert upper_bound(10**7, 10**9, 0.025) == pytest.approx(
        0.01 + 1.96 * 3.1464e-6, abs=1e-8
    )


def test_applies_only_base_rules_to_edge_case_rows_without_labels(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2, 49), prose(2, 50)]
    ids = [*range(len(EDGE_CASE_TEXTS)), 99, 99, None, None]
    signals_df = compute_signals(with_conflicting_columns(documents(spark, texts, ids)))
    result = apply_cutoffs(
        signals_df,
        calibrate_cutoffs(signals_df, spark.createDataFrame([], LABELS_SCHEMA)),
    )
    expected = [(*signals, not signals[-1]) for signals in map(base_signals, texts)]
    assert list(map(tuple, result.select(*BASE_COLUMNS, "kept").collect())) == expected


def test_each_stratum_uses_only_cutoffs_validated_on_its_holdout(spark):
    rows = [(prose(n), "prose", 1) for n in range(400)] + [
        (junk(n), "prose", 0) for n in range(90)
    ]
    rows += [(prose(n), "rare", 1) for n in range(400, 410)] + [
        (prose(999), "rare", 1)
    ] * 300
    rows += [
        (junk(0), "rare", None),
        (junk(300), "prose", None),
        (prose(1000), "prose", None),
    ]
    docs_df = spark.createDataFrame(
        [(n, *row[:2]) for n, row in enumerate(rows)], ["doc_id", "text", "lang"]
    )
    labels_df = spark.createDataFrame(
        [(n, row[2], 0) for n, row in enumerate(rows)], LABELS_SCHEMA
    )
    signals_df = compute_signals(docs_df)
    cutoffs_df = calibrate_cutoffs(
        signals_df, labels_df, Guarantee(max_false_rejection=0.02)
    )
    strata = {row.stratum: row for row in cutoffs_df.collect()}

    assert strata.keys() == {"prose", None}
    prose_row = strata["prose"]
    assert prose_row.risk_bound == upper_bound(
        prose_row.false_rejections, prose_row.holdout, (1 - 0.95) / 2
    )
    assert prose_row.risk_bound <= 0.02
    # The 300 duplicates of one text must not count as independent holdout samples.
    assert strata[None].holdout <= 11 and strata[None].cutoffs == {}
    kept_flags = [
        row.kept
        for row in apply_cutoffs(signals_df, cutoffs_df).select("kept").collect()
    ]
    assert sum(kept_flags[:400]) >= 396 and not any(kept_flags[400:490])
    assert kept_flags[-3:] == [True, False, True]


def test_stratum_calibration_stops_before_rule_causing_false_rejections(spark):
    def build_signals_df(texts, lang, first_id):
        rows = [(first_id + n, text, lang) for n, text in enumerate(texts)]
        return compute_signals(
            spark.createDataFrame(rows, ["doc_id", "text", "lang"]).coalesce(1)
        )

    # The tuning split has no high-quality texts with symbols, so only holdout validation
    # can prevent their rejection.
    code_df = build_signals_df(map(junk, range(3000, 3900, 3)), "code", 1000).filter(
        "text_hash % 4 != 0"
    )
    prose_df = build_signals_df(
        [*map(junk, range(60)), *map(prose, range(300))], "prose", 0
    )
    labels_df = spark.createDataFrame(
        [(n, int(n >= 60), 0) for n in range(1300)], LABELS_SCHEMA
    )
    signals_df = prose_df.unionByName(code_df)
    result = (
        apply_cutoffs(signals_df, calibrate_cutoffs(signals_df, labels_df))
        .select("id", "kept")
        .collect()
    )
    assert all(row.kept for row in result if row.id >= 1000)
    assert not any(row.kept for row in result if row.id < 60)


def test_empty_input(spark):
    signals_df = compute_signals(documents(spark, []))
    assert (
        apply_cutoffs(
            signals_df,
            calibrate_cutoffs(signals_df, spark.createDataFrame([], LABELS_SCHEMA)),
        ).collect()
        == []
    )


def test_sample_document_signals_and_error_rates(spark, sample_dir):
    result = {
        row.doc_id: row for row in quality_rule_verdicts(spark, sample_dir).collect()
    }
    for doc in read_parquet_rows(sample_dir, "documents"):
        assert tuple(
            result[doc["doc_id"]][name] for name in BASE_COLUMNS
        ) == base_signals(doc["text"])
    labels = [
        (row["quality"], result[row["doc_id"]])
        for row in read_parquet_rows(sample_dir, "labels")
    ]
    confusion_matrix = Counter(
        (label, row.kept) for label, row in labels if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
