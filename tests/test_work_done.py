"""Test scan and shuffle volumes of the most expensive jobs when inputs are treated as large."""

import pytest

from lossbook.incremental.customer_mart import (
    customer_mart_table,
    refresh_customer_mart,
    store_customer_mart,
)
from lossbook.incremental.fact_months import MonthlyFact
from lossbook.jobs.queries import claim_marts_batch
from lossbook.marts.queries import portfolio_cube
from lossbook.plans.customers import conform_customers
from lossbook.quality.queries import dq_fact_profile
from lossbook.runtime import tasks
from lossbook.runtime.scratch import materialize
from lossbook.sources.tables import Tables
from lossbook.streaming.claim_feed import DecisionLatencyStream
from lossbook.streaming.monitors import QualityMonitorStream
from tests.comparison import get_file_stats
from tests.deliveries import claim, frame, message
from tests.work import measured


@pytest.fixture
def tables(spark, sample_dir, as_if_large, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return Tables(spark, sample_dir)


@pytest.mark.parametrize(
    ("query", "scans"), [(claim_marts_batch, 3), (dq_fact_profile, 2)]
)
def test_claim_ids_are_shuffled_once(spark, tables, sample_dir, tmp_path, query, scans):
    with measured(spark, tmp_path) as metrics:
        query(spark, sample_dir).collect()
    assert len(metrics.scans(r"/claims\.parquet")) == scans
    assert len(metrics.shuffles("claim_id")) == 1


def test_cube_partition_count_scales_with_claim_count(
    spark, as_if_large, small_dir, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(tasks, "ROWS_PER_PARTITION", 500)
    with measured(spark, tmp_path) as metrics:
        portfolio_cube(spark, small_dir)
    assert 0 < max(metrics.task_rows, default=0) < 1_000


@pytest.mark.parametrize("kind", ["fact", "customer mart"])
def test_incremental_refresh_cost_scales_with_new_updates(
    spark, tables, tmp_path, kind
):
    dimensions = materialize(conform_customers(tables.customers)), tables.products
    updates_df = materialize(tables.claim_updates.filter("claim_id % 97 = 0"))
    path = tmp_path / "stored"
    fact = MonthlyFact(spark, path)
    mart = customer_mart_table(spark, path)

    def refresh():
        if kind == "fact":
            return fact.apply_claims(updates_df, *dimensions)
        return refresh_customer_mart(
            mart, tables.claims, updates_df, *dimensions
        ).collect()

    with measured(spark, tmp_path) as full_rebuild:
        if kind == "fact":
            fact.store(tables.claims, *dimensions)
        else:
            store_customer_mart(mart, tables.claims, *dimensions)
    with measured(spark, tmp_path) as first_refresh:
        assert refresh()
    file_stats = get_file_stats(path)
    with measured(spark, tmp_path) as second_refresh:
        assert not refresh()

    assert sum(first_refresh.shuffles()) < 0.6 * sum(full_rebuild.shuffles())
    assert (
        get_file_stats(path) == file_stats
        and sum(second_refresh.scans()) <= 5 * updates_df.count()
    )


@pytest.mark.parametrize(
    ("kind", "static", "log"),
    [
        (DecisionLatencyStream, [], "candidates"),
        (QualityMonitorStream, ["customers"], "messages"),
    ],
)
def test_new_claim_on_new_day_skips_previous_log_batches(
    spark, tables, tmp_path, kind, static, log
):
    job = kind(spark, tmp_path / "job", **tables.named(*static))
    source_dir = str(tmp_path / "inbox")
    tables.claim_updates.filter("month(updated_at) = 1").write.parquet(source_dir)
    job.catch_up(source_dir)
    decision_df = frame(
        spark, "claim_updates", [message(-1, "2026-06-01", claim(2**62))]
    )

    def ingest_and_count_old_rows_scanned(batch_id):
        decision_df.write.parquet(source_dir, mode="append")
        with measured(spark, tmp_path) as metrics:
            job.catch_up(source_dir)
        assert not metrics.scans(r"customers\.parquet")
        return sum(metrics.scans(f"/job/{log}(?!/batch={batch_id})"))

    assert ingest_and_count_old_rows_scanned(1) == 0
    # A redelivered message matches the original log row, which multiple scans may each read.
    assert 0 < ingest_and_count_old_rows_scanned(2) <= 4
