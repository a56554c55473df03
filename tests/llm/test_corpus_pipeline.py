"""End-to-end tests for the corpus pipeline. The abusive sentences are synthetic test data."""

import corpus_pipeline
from lossbook.runtime.scratch import materialize
from tests.llm.corpora import (
    LABELS_SCHEMA,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    split_words,
)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # Enough documents to validate the rules even for the one in seven with a null language.
    clean = {n: prose(n) for n in (*range(400), *range(1000, 1900))} | {
        400: prose(400, 20_000)
    }
    low_quality = {n: junk(n) for n in range(500, 560)} | {
        560: None,
        561: "",
        562: "too short",
    }
    toxic = {n: f"{prose(n)} You cretin, you maggot." for n in range(600, 660)}
    duplicates = {700: clean[3], 701: f"{clean[400]} The end."}
    ids, texts = zip(
        *(clean | low_quality | toxic | duplicates).items(),
        (5, clean[5]),
        (None, clean[6]),
    )
    labels = [
        (n, int(n not in low_quality), int(n in toxic)) for n in ids if n and n % 4
    ]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs = with_conflicting_columns(documents(spark, texts, ids))
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    expected_ids = list(ids)
    for (_, stage), removed_ids in zip(
        filter_stages, [low_quality, toxic, [*duplicates, 5, None]], strict=True
    ):
        filtered_df = materialize(stage(spark, docs, str(tmp_path)))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert filtered_df.dtypes == docs.dtypes
        assert sorted(str(row.doc_id) for row in filtered_df.collect()) == sorted(
            map(str, expected_ids)
        )
        docs = filtered_df
    token_counts_df = (
        packing_stage(spark, docs, str(tmp_path)).groupBy("doc_id").sum("n_tokens")
    )
    assert dict(token_counts_df.collect()) == {
        n: len(split_words(text)) for n, text in clean.items()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
