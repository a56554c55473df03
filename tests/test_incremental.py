"""Tests for incremental merges with partial, out-of-order, replayed and interrupted batches."""

import pytest
from pyspark.sql.functions import month

from lossbook.incremental import claims, customers, fact_months, quarantine
from lossbook.incremental.customer_mart import (
    customer_mart_table,
    refresh_customer_mart,
)
from lossbook.marts.customers import customer_mart
from lossbook.plans.customers import conform_customers
from lossbook.plans.fact import join_dimensions
from lossbook.plans.feeds import upsert_claims, get_latest_claim_messages
from lossbook.sources.schemas import CLAIMS, CUSTOMERS
from lossbook.sources.tables import Tables
from lossbook.sql_definitions import get_sql_definition
from tests.comparison import assert_matches_sql, assert_same_rows, get_file_stats
from tests.deliveries import claim, customer, frame, message, product


def make_out_of_order_batches(feed_df):
    """Return three batches: later messages, earlier messages, then a replay of the full feed."""
    is_later = month("updated_at") >= 3
    return [feed_df.filter(is_later), feed_df.filter(~is_later), feed_df]


def test_claim_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    target = claims.claims_table(spark, tmp_path)
    claims.store_claims(target, tables.claims)
    for batch_df in make_out_of_order_batches(tables.claim_updates):
        claims.merge_claim_feed(target, batch_df)

    expected_sql = (
        f"SELECT * EXCLUDE (change) FROM ({get_sql_definition('claims_upsert')})"
    )
    assert_matches_sql(
        target.read().select(*CLAIMS.names, "updated_at"), awkward_dir, expected_sql
    )
    assert_same_rows(target.read(3).collect(), target.read(2).collect())


def test_customer_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    target = customers.customers_table(spark, tmp_path)
    customers.store_customers(target, tables.customers)
    for batch_df in make_out_of_order_batches(tables.customer_updates):
        customers.merge_customer_feed(target, batch_df)

    expected_sql = f"SELECT * EXCLUDE (change) FROM ({get_sql_definition('customers_conformed_upsert')})"
    assert_matches_sql(target.read().select(CUSTOMERS.names), awkward_dir, expected_sql)
    assert_same_rows(target.read(3).collect(), target.read(2).collect())


def test_quarantine_deduplicates_messages_and_overwrites_outputs_on_rerun(
    spark, tmp_path
):
    valid = message(1, "2025-01-01", claim(1, status=None))
    invalid = message(
        2, "2025-01-02", claim(None, claim_amount=-1.0, claim_type="auto")
    )

    def read_output(outcome):
        return spark.read.parquet(str(tmp_path / outcome)).collect()

    quarantine.quarantine_feed(
        frame(spark, "claim_updates", [valid, invalid, invalid]), str(tmp_path)
    )
    reasons = "NULL_CLAIM_ID,NEGATIVE_AMOUNT,INVALID_CLAIM_TYPE"
    assert read_output("accepted") == [(*valid.values(), 1)]
    assert read_output("quarantined") == [(*invalid.values(), 2, reasons)]

    quarantine.quarantine_feed(frame(spark, "claim_updates", [valid]), str(tmp_path))
    assert (len(read_output("accepted")), read_output("quarantined")) == (1, [])


def test_fact_refresh_rewrites_only_affected_partitions_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    claim_dates = {
        1: "2024-01-05",
        2: "2024-02-05",
        3: "2024-03-05",
        4: "2024-03-06",
        5: None,
    }
    claims_df = frame(spark, "claims", [claim(*entry) for entry in claim_dates.items()])
    updates = [message(n, "2025-01-01", claim(n, "2024-04-01")) for n in (2, 3, 5, 6)]
    feed_df = frame(spark, "claim_updates", updates)
    path = str(tmp_path)
    conformed_df = frame(spark, "customers", [customer(1)])
    dimensions = conformed_df, frame(spark, "products", [product("AUTO")])
    expected_df = join_dimensions(
        upsert_claims(claims_df, get_latest_claim_messages(feed_df)), *dimensions
    )

    fact = fact_months.MonthlyFact(spark, path)
    write_months = fact_months._write_months
    fact.store(claims_df, *dimensions)
    stats_before = get_file_stats(tmp_path / "claim_month=2024-01")

    def fail_during_staging(df, folder, overwrite):
        write_months(df.limit(1), folder, overwrite)
        raise InterruptedError

    def fail_during_swap(df, folder, overwrite):
        if folder != path:
            return write_months(df, folder, overwrite)
        # Simulate a partial swap that leaves the March partition empty.
        expected_df.limit(0).write.parquet(
            f"{path}/claim_month=2024-03", mode="overwrite"
        )
        raise InterruptedError

    for failing_writer in (fail_during_staging, fail_during_swap):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(fact_months, "_write_months", failing_writer)
            fact.apply_claims(feed_df, *dimensions)
    for affected_months in ({"2024-02", "2024-03", "2024-04", None}, set()):
        assert fact.apply_claims(feed_df, *dimensions) == affected_months
        assert_same_rows(
            spark.read.parquet(path).drop("claim_month").collect(),
            expected_df.collect(),
        )
    assert (
        stats_before
        and get_file_stats(tmp_path / "claim_month=2024-01") == stats_before
    )


def test_customer_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    claims_df = frame(
        spark, "claims", [claim(1, "2024-01-05"), claim(2, None, customer_id=2)]
    )
    fact = fact_months.MonthlyFact(spark, tmp_path)
    fact.store(
        claims_df,
        frame(spark, "customers", [customer(1)]),
        frame(spark, "products", []),
    )
    customers_df = frame(spark, "customers", [customer(1), customer(2, tier=None)])
    assert fact.apply_customers(customers_df) == {None}
    stats_before = get_file_stats(tmp_path)
    assert (
        fact.apply_customers(customers_df) == set()
        and get_file_stats(tmp_path) == stats_before
    )
    actual = (
        fact.read().select("customer_name", "tier", "customer_match_status").collect()
    )
    assert_same_rows(
        actual, [("Customer_1", "GOLD", "MATCHED"), ("Customer_2", None, "MATCHED")]
    )


def test_customer_mart_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    mart = customer_mart_table(spark, tmp_path)
    dimensions = conform_customers(tables.customers), tables.products
    mart.replace(customer_mart(tables.claims, *dimensions))
    inputs = tables.claims, tables.claim_updates, *dimensions
    upserted_df = upsert_claims(
        tables.claims, get_latest_claim_messages(tables.claim_updates)
    )

    changes = {row.change for row in refresh_customer_mart(mart, *inputs).collect()}
    assert changes == {"INSERTED", "UPDATED", "DELETED"}
    assert refresh_customer_mart(mart, *inputs).isEmpty()
    assert_same_rows(
        mart.read().collect(), customer_mart(upserted_df, *dimensions).collect()
    )


def test_average_only_change_is_stored_but_not_reported(spark, tmp_path):
    claims_df = frame(spark, "claims", [claim(1), claim(2, claim_amount=None)])
    feed_df = frame(
        spark, "claim_updates", [message(1, "2025-01-01", claim(2, claim_amount=0.0))]
    )
    dimensions = frame(spark, "customers", []), frame(spark, "products", [])
    mart = customer_mart_table(spark, tmp_path)
    mart.replace(customer_mart(claims_df, *dimensions))
    assert refresh_customer_mart(mart, claims_df, feed_df, *dimensions).isEmpty()
    assert mart.read().first().average_claim_amount == 50.0


def test_refreshes_handle_repeated_changes_to_claim_month_and_customer(spark, tmp_path):
    claims_df = frame(spark, "claims", [claim(1, "2024-01-05")])
    messages = [
        message(1, "2025-01-01", claim(1, "2024-02-05", customer_id=2)),
        message(2, "2025-01-02", claim(1, "2024-03-05", customer_id=3)),
    ]
    dimensions = frame(spark, "customers", []), frame(spark, "products", [])
    fact = fact_months.MonthlyFact(spark, tmp_path / "fact")
    mart = customer_mart_table(spark, tmp_path / "mart")
    fact.store(claims_df, *dimensions)
    mart.replace(customer_mart(claims_df, *dimensions))
    for batch in (messages[:1], messages[1:], messages[:1], messages):
        feed_df = frame(spark, "claim_updates", batch)
        fact.apply_claims(feed_df, *dimensions)
        refresh_customer_mart(mart, claims_df, feed_df, *dimensions)

    assert fact.totals().collect() == [("2024-03", 1, 100.0)]
    assert [row.customer_id for row in mart.read().collect()] == [3]
