"""Tests for the toxicity and quality classifiers. The abusive sentences are synthetic test data."""

import os
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lossbook.llm.identity_terms import IDENTITY_TERMS, IdentityTermSwapper
from lossbook.llm.labels import labelled_sample, skip_unlabelled
from lossbook.llm.quality_model import boost, fit_quality, score_quality
from lossbook.llm.queries import quality_scores, toxicity_scores
from lossbook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)

CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
# (query, label column, number of folds, held-out fold, decision threshold)
QUERIES = [
    (toxicity_scores, "toxic", 5, 0, 0.5),
    (quality_scores, "quality", 4, 2, 0.7),
]


def test_swaps_only_whole_words_within_same_identity_category():
    swapper = IdentityTermSwapper([("Women", "men"), ("deaf",)])
    pairs = list(swapper.counterfactuals("The menu is fine. Deaf WOMEN sing! No one"))
    assert pairs == [(" deaf women sing", " deaf men sing")]


def test_counterfactual_penalty_prevents_false_positives_on_neutral_mentions(spark):
    insults = ["vermin", "imbeciles", "parasites", "cretins", "maggots", "dimwits"]
    toxic = [f"{prose(n, 12)} Muslims are {insults[n % 6]}." for n in range(90)]
    clean = [
        f"{prose(n, 12)} {'Christians' if n % 2 else 'They'} are here."
        for n in range(90, 500)
    ]
    docs = documents(spark, toxic + clean)
    labels = spark.createDataFrame(
        [(n, 1, int(n < 90)) for n in range(500)], LABELS_SCHEMA
    )
    groups = next(category for category in IDENTITY_TERMS if "muslims" in category)
    neutral = pa.array([f"Many {group} live in our town." for group in groups])
    abusive = pa.array(
        [f"Those {group} are \N{LEFT DOUBLE QUOTATION MARK}VERMIN!" for group in groups]
    )

    assert (
        fit_toxicity(docs, labels, counterfactual_weight=0).predict(neutral).max() > 0.5
    )
    debiased_model = fit_toxicity(docs, labels)
    assert (
        debiased_model.predict(neutral).max() < 0.1
        and np.ptp(debiased_model.predict(neutral)) < 0.02
    )
    assert debiased_model.predict(abusive).min() > 0.5
    long_toxic_text = f"{prose(1, 3000)} Cretins, maggots, parasites."
    assert debiased_model.predict(
        pa.array([long_toxic_text, prose(1, 3000)])
    ).round().tolist() == [1, 0]


def test_learns_weight_for_every_word_in_large_toxic_vocabulary(spark):
    # Synthetic insults, too short to share a stem.
    insults = [f"{n:03x}" for n in range(1300)]
    texts = [*insults * 8, *["good morning"] * 15_000]
    labels = [(n, 1, int(n < 8 * len(insults))) for n in range(len(texts))]
    model = fit_toxicity(
        documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert sorted(model.features.to_pylist()) == insults
    assert model.predict(pa.array(insults)).min() > 0.5
    assert model.predict(pa.array(["good morning"]))[0] < 0.5


def test_shrinkage_prevents_overfitting_to_label_noise(spark):
    toxic = [f"{prose(n, 12)} Vermin!" for n in range(60)]
    mislabelled = [f"{prose(n, 12)} Quince jam." for n in range(60, 63)]
    docs = documents(
        spark, [*toxic, *mislabelled, *(prose(n, 12) for n in range(63, 400))]
    )
    labels = spark.createDataFrame(
        [(n, 1, int(n < 63)) for n in range(400)], LABELS_SCHEMA
    )
    texts = pa.array(["We made quince jam.", "They are vermin."])

    assert fit_toxicity(docs, labels, shrinkage=0).predict(texts).round().tolist() == [
        1,
        1,
    ]
    assert fit_toxicity(docs, labels).predict(texts).round().tolist() == [0, 1]


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(int)

    def compute_accuracy(model):
        return np.mean(model.predict(features[3000:]).round() == labels[3000:])

    assert compute_accuracy(boost(features[:3000], labels[:3000], pairs=0)) < 0.6
    model = boost(features[:3000], labels[:3000], pairs=1)
    assert model.terms[-1].features == (1, 3) and compute_accuracy(model) > 0.95


def test_sample_is_bounded_deterministic_and_skips_invalid_labels(spark):
    docs = documents(
        spark, [f"text {n}" for n in range(60)], [*range(50), *[9] * 9, None]
    )
    valid_labels = [(n, n % 2, 0) for n in range(3, 50)] * 2
    labels = spark.createDataFrame(
        [*valid_labels, (0, None, 0), (1, 7, 0), (2, 0, 0), (2, 1, 0), (None, 1, 0)],
        LABELS_SCHEMA,
    )

    def get_sample_ids(size, n_partitions):
        sample = labelled_sample(
            docs, labels.repartition(n_partitions), size, "doc_id", "text", "quality"
        )
        return sorted(row.id for row in sample.collect())

    assert get_sample_ids(100, 1) == list(range(3, 50))
    assert len(
        sample_ids := get_sample_ids(10, 1)
    ) == 10 and sample_ids == get_sample_ids(10, 4)


def test_orphan_labels_do_not_reduce_sample_size(spark):
    docs = documents(spark, [f"text {n}" for n in range(30)])
    labels = spark.range(50_000).selectExpr("id AS doc_id", "id % 2 AS quality")
    assert labelled_sample(docs, labels, 20, "doc_id", "text", "quality").count() == 20


@pytest.mark.parametrize(("limit", "left"), [(4, [1, 1, 3]), (3, [1, 1, 2, 3, None])])
def test_skip_unlabelled_does_not_drop_or_duplicate_labelled_rows(
    spark, monkeypatch, limit, left
):
    monkeypatch.setattr("lossbook.llm.labels.MAX_BROADCAST_LABELS", limit)
    docs = with_conflicting_columns(documents(spark, "aabcd", [1, 1, 2, 3, None]))
    labels = spark.createDataFrame([(n, 1, 0) for n in (1, 3, 3, None)], LABELS_SCHEMA)
    assert [row.doc_id for row in skip_unlabelled(docs, labels).collect()] == left


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_fits_and_scores_edge_case_rows(spark, fit, score):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(30)),
        *(f"{junk(n)} cretin" for n in range(30)),
    ]
    ids = [*range(len(texts)), 70, None]
    docs = with_conflicting_columns(
        documents(spark, [*texts, texts[-1], texts[-1]], ids)
    )
    labels = spark.createDataFrame(
        [(n, int(n < 41), int(n >= 41)) for n in range(71)], LABELS_SCHEMA
    )
    model = fit(docs, with_conflicting_columns(labels))
    scores = [row.score for row in score(docs, model).select("score").collect()]
    assert len(scores) == 73 and all(0 <= value <= 1 for value in scores)
    assert len(set(scores[:3])) == len(set(scores[-3:])) == 1
    assert abs(scores[20] - scores[60]) > 0.8


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_handles_empty_labels_and_documents(spark, fit, score):
    model = fit(documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert score(documents(spark, []), model).collect() == []
    assert score(documents(spark, ["some text"]), model).first().score == pytest.approx(
        1 / 3
    )


@pytest.mark.parametrize(("query", "label", "folds", "held_out", "threshold"), QUERIES)
def test_predicts_held_out_fold_without_label_leakage(
    spark, tmp_path, query, label, folds, held_out, threshold
):
    # The smaller datasets have too few toxic documents in the held-out fold.
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")

    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == held_out

    predictions = {row.doc_id: row for row in query(spark, sample_dir).collect()}
    assert len(predictions) == len(read_parquet_rows(sample_dir, "documents"))
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    assert all(
        row.predicted == (row.score >= threshold) for row in predictions.values()
    )
    labels = read_parquet_rows(sample_dir, "labels")
    held_out_pairs = [
        (row[label], predictions[row["doc_id"]].predicted)
        for row in labels
        if is_held_out(row["doc_id"])
    ]
    recalls = [
        np.mean([y_pred == cls for y_true, y_pred in held_out_pairs if y_true == cls])
        for cls in (0, 1)
    ]
    assert np.mean(recalls) > 0.93

    flipped_labels = [
        row | {label: row[label] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert {
        row.doc_id: row for row in query(spark, str(tmp_path)).collect()
    } == predictions
