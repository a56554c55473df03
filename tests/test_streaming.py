"""Test that each streaming job matches its batch query across micro-batches and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lossbook.sources.keyed_table import KeyedTable
from lossbook.sources.tables import Tables
from lossbook.sql_definitions import get_sql_definition
from lossbook.streaming.claim_feed import DecisionLatencyStream, LatestClaimsStream
from lossbook.streaming.claims import EpisodeStream, FactStream, MonthlyMartStream
from lossbook.streaming.customers import ConformedCustomersStream
from lossbook.streaming.monitors import PortfolioMetricsStream, QualityMonitorStream
from tests.comparison import assert_matches_sql
from tests.deliveries import create_arrow_table, claim, frame, message, product

# SQL definition of the expected result -> (job class, streaming source, static tables).
JOBS = {
    "stream_fact_claims": (FactStream, "claims", ["customers", "products"]),
    "stream_monthly_summary": (MonthlyMartStream, "claims", ["products"]),
    "stream_claim_episodes": (EpisodeStream, "claims", []),
    "stream_customers_conformed": (ConformedCustomersStream, "customers", []),
    "stream_claims_upsert": (LatestClaimsStream, "claim_updates", []),
    "stream_decision_latency": (DecisionLatencyStream, "claim_updates", []),
    "stream_portfolio_kpis": (PortfolioMetricsStream, "claim_updates", ["products"]),
    "stream_quality_monitor": (QualityMonitorStream, "claim_updates", ["customers"]),
}


class StreamSourceDirectory:
    """A file source directory that receives Parquet files with increasing modification times."""

    def __init__(self, directory):
        directory.mkdir()
        self.path = str(directory)
        self.arrivals = 0

    def deliver(self, table):
        self.arrivals += 1
        file_path = Path(self.path) / f"{self.arrivals}.parquet"
        pq.write_table(table, file_path)
        os.utime(file_path, (self.arrivals, self.arrivals))
        return self.path


@pytest.fixture
def inbox(tmp_path):
    return StreamSourceDirectory(tmp_path / "inbox")


def stop(*_):
    raise RuntimeError("stopped by the test")


@pytest.mark.parametrize("definition", JOBS)
def test_restarts_and_batch_sizes_do_not_change_result(
    spark, awkward_dir, tmp_path, inbox, monkeypatch, definition
):
    job_class, source, static_tables = JOBS[definition]
    tables = Tables(spark, awkward_dir)
    first, second, *remaining = map(
        pq.read_table, sorted(Path(tables.path(source)).iterdir())
    )

    def create_job():
        return job_class(spark, str(tmp_path / "job"), **tables.named(*static_tables))

    def run_and_fail_after_write():
        job = create_job()
        original_store = job.store
        job.store = lambda batch_df, batch_id: stop(original_store(batch_df, batch_id))
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.catch_up(inbox.path)

    inbox.deliver(first)
    run_and_fail_after_write()
    create_job().catch_up(inbox.path)

    inbox.deliver(second)
    if job_class in (PortfolioMetricsStream, QualityMonitorStream):
        with monkeypatch.context() as partial_write_patch:
            partial_write_patch.setattr(KeyedTable, "replace", stop)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                create_job().catch_up(inbox.path)
    run_and_fail_after_write()

    for part in [first.slice(0, 0), *remaining]:
        inbox.deliver(part)
    result_df = (
        create_job()
        .catch_up(inbox.path, files_per_batch=1)
        .catch_up(inbox.path)
        .result()
    )
    assert_matches_sql(result_df, awkward_dir, get_sql_definition(definition))


def test_late_claim_merges_episodes_within_inclusive_720_hour_gap(
    spark, tmp_path, inbox
):
    job = EpisodeStream(spark, str(tmp_path / "job"))

    def ingest_and_get_episode_sizes(*timestamps):
        job.catch_up(
            inbox.deliver(
                create_arrow_table("claims", [claim(1, ts) for ts in timestamps])
            )
        )
        return [
            row.claim_rows for row in job.result().orderBy("first_claim_at").collect()
        ]

    assert ingest_and_get_episode_sizes(
        "2023-03-01", "2023-04-30", "2023-05-30 00:00:00.000001"
    ) == [1, 1, 1]
    assert ingest_and_get_episode_sizes("2023-03-31") == [3, 1]


def test_out_of_order_pending_update_matches_earlier_decision(spark, tmp_path, inbox):
    job = DecisionLatencyStream(spark, str(tmp_path / "job"))

    def ingest_and_get_latency(update_id, updated_at, status):
        updates = create_arrow_table(
            "claim_updates", [message(update_id, updated_at, claim(1, status=status))]
        )
        job.catch_up(inbox.deliver(updates))
        return job.result().select("decision", "wait_hours").collect()

    assert ingest_and_get_latency(1, "2025-01-02", "REJECTED") == []
    assert ingest_and_get_latency(2, "2025-01-03", "PENDING") == [(None, None)]
    assert ingest_and_get_latency(3, "2025-01-03", "APPROVED") == [("APPROVED", 0.0)]
    assert ingest_and_get_latency(4, "2025-01-01", "PENDING") == [("REJECTED", 24.0)]


def test_reclassifying_last_claim_removes_empty_group(spark, tmp_path, inbox):
    products_df = frame(spark, "products", [product("AUTO"), product("LIFE")])
    job = PortfolioMetricsStream(spark, str(tmp_path / "job"), products_df)
    inbox.deliver(
        create_arrow_table("claim_updates", [message(1, "2025-01-01", claim(1))])
    )
    updated_claim = claim(1, claim_type="LIFE", country=None, claim_amount=None)
    inbox.deliver(
        create_arrow_table("claim_updates", [message(2, "2025-01-02", updated_claim)])
    )
    metrics = job.catch_up(inbox.path, files_per_batch=1).result().collect()
    assert metrics == [("health_life", None, 1, 0.0, 1, 0, 0)]


def test_running_stream_picks_up_new_files(spark, tmp_path, inbox):
    job = LatestClaimsStream(spark, str(tmp_path / "job"))
    query = job.start(inbox.path, every="100 milliseconds")
    try:
        for n in (1, 2):
            updates_df = frame(
                spark, "claim_updates", [message(n, "2025-01-01", claim(n))]
            )
            updates_df.write.parquet(inbox.path, mode="append")
            query.processAllAvailable()
            assert job.result().count() == n
    finally:
        query.stop()
