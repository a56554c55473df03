"""Tests for source readers, CSV I/O, scratch storage and KeyedTable."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit

from lossbook.runtime.scratch import (
    CHECKPOINT_DIR_CONFIG_KEY,
    IterationCheckpointer,
    materialize,
    create_scratch_folder,
)
from lossbook.runtime.storage import exists, join_path, remove_temporary_folder
from lossbook.sources import keyed_table, schemas
from lossbook.sources.csv import read_csv_file, write_csv_file
from lossbook.sources.keyed_table import KeyedTable
from lossbook.sources.tables import MissingColumnsError, conform_to_schema
from tests.comparison import assert_same_rows, get_file_stats, get_physical_plan
from tests.deliveries import claim, frame, create_dataframe


def test_join_path_preserves_uri_scheme():
    assert (
        join_path("s3a://bucket/marts/", "kpi_summary")
        == "s3a://bucket/marts/kpi_summary"
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("date", datetime(2023, 6, 15)),
        ("timestamp", datetime(2023, 6, 15, 23, 30)),
        ("string", datetime(2023, 6, 15, 23, 30)),
    ],
)
def test_conform_to_schema_casts_dates_and_drops_extra_columns(spark, kind, expected):
    claims_df = frame(spark, "claims", [claim(1, "2023-06-15 23:30")])
    raw_df = claims_df.withColumns(
        {"claim_date": col("claim_date").cast(kind), "note": lit(1)}
    )
    conformed_df = conform_to_schema(raw_df, schemas.CLAIMS, "claims")
    assert conformed_df.dtypes == claims_df.dtypes
    assert conformed_df.first().claim_date == expected


def test_conform_to_schema_reports_missing_columns(spark):
    with pytest.raises(
        MissingColumnsError, match="here lacks the columns status, country"
    ):
        conform_to_schema(
            frame(spark, "claims", []).drop("status", "country"), schemas.CLAIMS, "here"
        )


class TestCsv:
    SCHEMA = "first string, amount double, last string"
    texts = st.none() | st.text(alphabet=",\"\\\n\r\t #a'é未😀", max_size=6)
    amounts = st.none() | st.floats(allow_nan=False, allow_infinity=False)

    @settings(max_examples=10, deadline=None, derandomize=True, database=None)
    @given(rows=st.lists(st.tuples(texts, amounts, texts), min_size=40, max_size=80))
    @example(
        rows=[
            ("#", 0.1 + 0.2, "a\r\nb"),
            (" ", None, "\r"),
            ('""', 1e-9, '"'),
            (None,) * 3,
        ]
    )
    def test_round_trip_preserves_values_except_empty_strings(
        self, spark, tmp_path_factory, rows
    ):
        path = str(tmp_path_factory.mktemp("csv") / "report.csv")
        write_csv_file(create_dataframe(spark, self.SCHEMA, rows), path)
        expected = [
            (first or None, amount, last or None) for first, amount, last in rows
        ]
        actual = read_csv_file(spark, path, self.SCHEMA).collect()
        assert sorted(map(repr, map(tuple, actual))) == sorted(map(repr, expected))

    def test_overwrites_file_and_writes_header_for_empty_input(self, spark, tmp_path):
        path = tmp_path / "report.csv"
        write_csv_file(
            create_dataframe(spark, self.SCHEMA, [("", 1.5, None)]), str(path)
        )
        assert path.read_text() == "first,amount,last\n,1.5,\n"
        write_csv_file(create_dataframe(spark, self.SCHEMA, []), str(path))
        assert path.read_text() == "first,amount,last\n"

    @pytest.mark.parametrize(
        "text", ["last,amount,first\na,1,b\n", "first,amount,last\na,much,b\n"]
    )
    def test_rejects_mismatched_header_or_malformed_value(self, spark, tmp_path, text):
        path = tmp_path / "report.csv"
        path.write_text(text)
        with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
            read_csv_file(spark, str(path), self.SCHEMA).collect()


class TestScratch:
    def test_materialize_writes_under_checkpoint_dir(self, spark):
        files = materialize(spark.range(3)).inputFiles()
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert files and all(
            checkpoint_dir.removeprefix("file:") in file for file in files
        )

    def test_cluster_requires_shared_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
            create_scratch_folder(
                SimpleNamespace(conf={}, sparkContext=context), "step"
            )


class TestKeyedTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *values: create_dataframe(spark, "key int, value string", values)

    @pytest.fixture
    def table(self, spark, tmp_path, rows, monkeypatch):
        monkeypatch.setattr(keyed_table, "MAX_CHANGE_SHARE", 1_000)
        seeded_table = KeyedTable(spark, tmp_path, ["key"])
        seeded_table.replace(rows((1, "a"), (1, "b"), (2, "c"), (None, "d")))
        return seeded_table

    def test_upsert_replaces_or_deletes_all_rows_for_key(self, table, rows):
        table.upsert(rows((1, "e"), (3, "f"), (3, "g")), deleted=rows((2, None)))
        table.upsert(rows((2, "back"), (3, "h")), deleted=rows((1, None)))
        assert_same_rows(table.read().collect(), [(2, "back"), (3, "h"), (None, "d")])
        assert_same_rows(
            table.read(1).collect(), [(1, "e"), (3, "f"), (3, "g"), (None, "d")]
        )
        assert_same_rows(
            table.rows_for(rows((1, ""), (3, ""), (3, ""))).collect(), [(3, "h")]
        )

    def test_key_range_filter_is_pushed_down_to_scan(self, table, rows):
        assert "GreaterThanOrEqual(key,2)" in get_physical_plan(
            table.rows_for(rows((2, ""), (9, "")))
        )
        assert (
            table.rows_for(rows()).isEmpty()
            and table.rows_for(rows((None, ""))).isEmpty()
        )

    def test_supports_null_keys(self, spark, table, rows):
        null_key_table = KeyedTable(spark, table.path, ["key"], null_keys=True)
        null_key_table.upsert(rows((None, "e")))
        assert_same_rows(
            null_key_table.rows_for(rows((None, ""))).collect(), [(None, "e")]
        )

    def test_upsert_preserves_existing_files_and_replay_is_noop(self, table, rows):
        stats_before = get_file_stats(table.path)
        table.upsert(rows((1, "e")), version=1)
        stats_after = get_file_stats(table.path)
        table.upsert(rows((1, "replayed")), version=1)
        assert (
            stats_before.items()
            < stats_after.items()
            == get_file_stats(table.path).items()
        )

    def test_rejects_stale_version_after_stream_reset(self, table, rows):
        table.upsert(rows((1, "e")), version=1)
        with pytest.raises(ValueError, match="is at version 1"):
            table.upsert(rows((1, "from the start")), version=0)

    def test_incomplete_write_is_ignored_and_can_be_retried(self, table, rows):
        incomplete_dir = Path(table.path) / "000000000001.changes"
        incomplete_dir.mkdir()
        # Simulate a truncated Parquet file left by a crash.
        (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1")
        assert table.read().count() == 4
        table.upsert(rows((1, "e")))
        assert_same_rows(table.read().collect(), [(1, "e"), (2, "c"), (None, "d")])

    @pytest.mark.parametrize(
        ("limit", "value"), [("MAX_CHANGE_FOLDERS", 1), ("MAX_CHANGE_SHARE", 0)]
    )
    def test_compacts_to_snapshot_when_changes_exceed_limit(
        self, table, rows, monkeypatch, limit, value
    ):
        monkeypatch.setattr(keyed_table, limit, value)
        table.upsert(rows((1, "e")))
        table.upsert(rows((3, "f")), deleted=rows((2, None)))
        assert table.superseded_folders() == []
        table.upsert(rows((3, "g")))
        superseded = [Path(folder).name for folder in table.superseded_folders()]
        assert superseded == ["000000000000.snapshot", "000000000001.changes"]
        assert_same_rows(table.read().collect(), [(1, "e"), (3, "g"), (None, "d")])

    def test_read_raises_for_missing_table(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="no complete version"):
            KeyedTable(spark, tmp_path / "absent", ["key"]).read()


def test_cleanup_removes_old_checkpoints_but_keeps_non_temporary_dirs(spark, tmp_path):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    files = first_df.inputFiles()
    assert checkpointer.advance(first_df.filter("id > 0")).count() == 2
    assert files and not any(exists(spark, file) for file in files)
    remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()
