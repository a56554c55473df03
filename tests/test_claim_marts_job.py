"""Tests for the claim marts batch job: publishing, quality gate failures and crash recovery."""

import json
import logging

import pytest

from lossbook.jobs.claim_marts import published_totals, refresh_marts, run_claim_marts
from lossbook.quality.gate import (
    DUPLICATE_CLAIM_IDS,
    ROW_COUNT_MISMATCH,
    QualityGateError,
)
from lossbook.sources.tables import Tables
from tests.comparison import get_file_stats
from tests.deliveries import claim, customer, frame, product, write_source_tables


def refresh(spark, root, claims, products=(product("AUTO"),)):
    tables = {"claims": claims, "customers": [customer(1)], "products": products}
    return refresh_marts(
        *(frame(spark, table, rows) for table, rows in tables.items()), str(root)
    )


def test_quality_gate_failure_reports_check_and_preserves_existing_marts(
    spark, tmp_path
):
    quality = refresh(
        spark, tmp_path, [claim(1, claim_amount=-5.0, status="LOST", customer_id=9)]
    )
    assert (
        quality["claims"]["negative_claim_amounts"]
        == quality["claims"]["invalid_status"]
        == 1
    )
    stats_before = get_file_stats(tmp_path)

    with pytest.raises(QualityGateError, match=ROW_COUNT_MISMATCH):
        refresh(
            spark, tmp_path, [claim(1)], [product("AUTO"), product("AUTO", version=2)]
        )
    with pytest.raises(QualityGateError, match=DUPLICATE_CLAIM_IDS):
        refresh(spark, tmp_path, [claim(None), claim(None)])
    assert get_file_stats(tmp_path) == stats_before
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_rerun_overwrites_partial_output_of_interrupted_run(spark, tmp_path):
    # Simulate partial mart output left by a crash.
    stale_file = tmp_path / "risk_summary" / "_temporary" / "0" / "part-0.parquet"
    stale_file.parent.mkdir(parents=True)
    stale_file.write_bytes(b"PAR1")
    spark.range(5).write.parquet(str(tmp_path / "kpi_summary"))

    refresh(spark, tmp_path, [claim(1), claim(2)])
    totals = {
        row.mart: row[2:] for row in published_totals(spark, str(tmp_path)).collect()
    }
    assert totals.pop("health_life_portfolio") == (0, 0, None)
    assert set(totals.values()) == {(1, 2, 200.0)}
    assert not stale_file.exists()


def test_rules_file_applies_to_quality_checks_and_marts(spark, tmp_path):
    rules = {
        "portfolios": {"health_life": ["AUTO"], "property_casualty": []},
        "claim_status": {"approved": "PAID", "rejected": "DENIED", "pending": "OPEN"},
        "unknown_customer_tier": "UNRATED",
    }
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    claims = [claim(1, status="PAID"), claim(2)]
    data_dir = write_source_tables(
        tmp_path / "delivery", claims=claims, products=[product("AUTO")]
    )
    sources = Tables(spark, data_dir).extract_paths()
    root = tmp_path / "marts"
    quality = run_claim_marts(spark, *sources, str(root), str(tmp_path / "rules.json"))

    row = spark.read.parquet(str(root / "health_life_portfolio")).first()
    assert (row.customer_tier, row.product_code, row.approval_rate) == (
        "UNRATED",
        "AUTO",
        50.0,
    )
    assert quality["claims"]["invalid_status"] == 1
