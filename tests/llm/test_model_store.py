"""Test that saving and loading a model preserves its scores. Abusive text here is synthetic."""

import pytest
from pyspark.errors import AnalysisException

from lossbook.llm import model_store as store
from lossbook.llm.language_model import fit_language_model, score_texts
from lossbook.llm.quality_model import fit_quality, score_quality
from lossbook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import LABELS_SCHEMA, EDGE_CASE_TEXTS, documents, junk, prose

MODELS = {
    "toxicity": (
        fit_toxicity,
        score_toxicity,
        store.save_toxicity,
        store.load_toxicity,
    ),
    "quality": (fit_quality, score_quality, store.save_quality, store.load_quality),
    "language": (
        lambda docs_df, _: fit_language_model(docs_df),
        score_texts,
        store.save_language_model,
        store.load_language_model,
    ),
}


@pytest.mark.parametrize("examples", [30, 0])
@pytest.mark.parametrize("kind", MODELS)
def test_model_round_trip_preserves_scores_on_unseen_texts(
    spark, tmp_path, kind, examples
):
    fit, score, save, load = MODELS[kind]
    toxic_texts = [f"{junk(n)} you utter cretin" for n in range(examples)]
    labels = [(n, int(n < examples), int(n >= examples)) for n in range(2 * examples)]
    train_df = documents(spark, [*map(prose, range(examples)), *toxic_texts])
    fitted_model = fit(train_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    save(spark, fitted_model, str(tmp_path / "model"))

    eval_df = documents(
        spark, [*EDGE_CASE_TEXTS[:-1], prose(99), f"{junk(99)} you utter cretin"]
    )
    scored_rows = sorted(score(eval_df, load(spark, str(tmp_path / "model"))).collect())
    assert scored_rows == sorted(score(eval_df, fitted_model).collect())
    assert (scored_rows[-1].score != scored_rows[-2].score) == bool(examples)


@pytest.mark.parametrize("kind", MODELS)
def test_load_rejects_non_model_table(spark, small_dir, kind):
    with pytest.raises(AnalysisException):
        MODELS[kind][-1](spark, f"{small_dir}/documents.parquet")
