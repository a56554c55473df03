"""Tests for reruns and validation failures in the month-end close and star schema jobs."""

import pytest

from lossbook.jobs import month_end
from lossbook.jobs.star_schema import IntegrityError, member_usage, publish_star
from lossbook.quality.gate import QualityGateError
from tests.comparison import assert_same_rows, get_file_stats
from tests.deliveries import claim, customer, frame, message, product


def test_close_is_idempotent_and_rejects_unreconciled_ledger(
    spark, tmp_path, monkeypatch
):
    claims_df = frame(spark, "claims", [claim(1)])
    feed_df = frame(
        spark,
        "claim_updates",
        [message(1, "2025-01-09", claim(1, claim_type="HOME"))] * 2,
    )
    for _ in range(2):
        month_end.close_months(claims_df, feed_df, str(tmp_path))
    expected = [
        ("2025-01", 1, "AUTO", "revised", -100.0),
        ("2025-01", 1, "HOME", "revised", 100.0),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "ledger")).collect(), expected)

    stats_before = get_file_stats(tmp_path / "roll_forward")
    build_ledger = month_end._ledger
    monkeypatch.setattr(
        month_end, "_ledger", lambda *args: build_ledger(*args).filter("amount > 0")
    )
    with pytest.raises(month_end.ReconciliationError, match="AUTO"):
        month_end.close_months(claims_df, feed_df, str(tmp_path))
    assert get_file_stats(tmp_path / "roll_forward") == stats_before


def test_star_schema_preserves_output_on_gate_failure_and_detects_orphan_keys(
    spark, tmp_path
):
    dimensions = frame(spark, "customers", [customer(1)]), frame(
        spark, "products", [product("AUTO")]
    )
    publish_star(frame(spark, "claims", [claim(1)]), *dimensions, str(tmp_path))
    stats_before = get_file_stats(tmp_path)
    with pytest.raises(QualityGateError):
        publish_star(frame(spark, "claims", [claim(1)] * 2), *dimensions, str(tmp_path))
    assert get_file_stats(tmp_path) == stats_before

    unknown_member_df = spark.range(1).selectExpr(
        "id AS customer_key", "id AS customer_id"
    )
    unknown_member_df.write.parquet(str(tmp_path / "customer"), mode="overwrite")
    with pytest.raises(IntegrityError, match="customer key 1"):
        member_usage(spark, str(tmp_path))
