"""Tests for the corpus operators' CLI, using small sample datasets."""

import os
from collections import defaultdict

import pytest
import tokenizers

from lossbook.llm.cli import main
from lossbook.llm.queries import TOKENIZER_FILE, read_table
from lossbook.llm.warc import write_archives
from tests.llm.corpora import read_parquet_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and returns its output rows."""

    def run_command(command, **options):
        args = [f"--{name}={value}" for name, value in options.items()]
        assert main([command, *args, f"--output={tmp_path}/{command}.parquet"]) == 0
        return read_parquet_rows(tmp_path, command)

    return run_command


def test_filters_deduplicates_and_packs_documents_as_token_ids(
    run, small_dir, tmp_path
):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    table_paths = {
        name: f"{small_dir}/{name}.parquet" for name in ("documents", "labels")
    }
    filtered = run("filter", **table_paths)
    deduplicated = run("deduplicate", documents=tmp_path / "filter.parquet")
    assert (
        0
        < len(deduplicated)
        < len(filtered)
        < len(read_parquet_rows(small_dir, "documents"))
    )

    tokens_by_doc = defaultdict(dict)
    for row in run(
        "pack", documents=tmp_path / "deduplicate.parquet", tokenizer=tokenizer_path
    ):
        for piece in row["pieces"]:
            ids = row["ids"][piece["sequence_offset"] :][: piece["n_tokens"]]
            tokens_by_doc[piece["doc_id"]].update(enumerate(ids, piece["doc_offset"]))
    encode = tokenizers.Tokenizer.from_file(tokenizer_path).encode
    assert tokens_by_doc == {
        doc["doc_id"]: dict(
            enumerate(encode(doc["text"], add_special_tokens=False).ids)
        )
        for doc in deduplicated
    }


@pytest.mark.parametrize(
    ("command", "tables", "rows_each"),
    [
        ("extract", {"pages": "pages"}, 1),
        ("toxicity", {"documents": "documents", "labels": "labels"}, 1),
        ("quality", {"documents": "documents", "labels": "labels"}, 1),
        ("likelihood", {"documents": "documents", "training": "documents"}, 1),
        ("search", {"queries": "embeddings", "vectors": "embeddings"}, 20),
    ],
)
def test_writes_expected_row_count_per_input_row(
    run, small_dir, command, tables, rows_each
):
    table_paths = {
        option: f"{small_dir}/{table}.parquet" for option, table in tables.items()
    }
    input_rows = read_parquet_rows(small_dir, next(iter(tables.values())))
    assert len(run(command, **table_paths)) == rows_each * len(input_rows)


@pytest.mark.parametrize(
    ("command", "source", "table"),
    [
        ("filter", "labels", "labels"),
        ("toxicity", "labels", "labels"),
        ("quality", "labels", "labels"),
        ("likelihood", "training", "documents"),
    ],
)
def test_saved_model_reproduces_scores(
    spark, sample_dir, tmp_path, command, source, table
):
    def run_cli(output, *options):
        documents_arg = f"--documents={sample_dir}/documents.parquet"
        return main(
            [command, documents_arg, *options, f"--output={tmp_path}/{output}.parquet"]
        )

    def read_scores(output):
        return {
            row["doc_id"]: row.get("score", 1)
            for row in read_parquet_rows(tmp_path, output)
        }

    train_args = (
        f"--{source}={sample_dir}/{table}.parquet",
        f"--save-model={tmp_path}/model",
    )
    assert (
        run_cli("learnt", *train_args)
        == run_cli("applied", f"--model={tmp_path}/model")
        == 0
    )
    assert read_scores("applied") == pytest.approx(read_scores("learnt"), rel=1e-12)
    assert run_cli("overwritten", *train_args) == 1


def test_unpacks_archives_and_converts_records_to_pages(
    run, spark, small_dir, tmp_path
):
    write_archives(read_table(spark, small_dir, "pages"), str(tmp_path / "archives"))
    records = run("unpack", archives=tmp_path / "archives")
    expected = {page["page_id"]: None for page in read_parquet_rows(small_dir, "pages")}
    assert {record["page_id"]: record["error"] for record in records} == expected
    pages = run("pages", records=tmp_path / "unpack.parquet")
    expected = {
        page["page_id"]: page["html"] for page in read_parquet_rows(small_dir, "pages")
    }
    assert {page["page_id"]: page["html"] for page in pages} == expected


def test_rejects_missing_input_and_existing_output(spark, small_dir, tmp_path):
    assert (
        main(["extract", f"--pages={tmp_path}/none", f"--output={tmp_path}/new"]) == 1
    )
    assert (
        main(["extract", f"--pages={small_dir}/pages.parquet", f"--output={tmp_path}"])
        == 1
    )
    assert list(tmp_path.iterdir()) == []
