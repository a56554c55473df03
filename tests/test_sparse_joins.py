"""Tests that Bloom filter joins and the refreshes using them shuffle only candidate matches."""

import pytest
from pyspark.sql.functions import col

from lossbook.incremental.fact_months import MonthlyFact
from lossbook.operators import joins, key_filter
from lossbook.plans.fact import join_dimensions
from tests.comparison import assert_same_rows
from tests.deliveries import claim, customer, frame, message, product, create_dataframe
from tests.work import measured

CLAIMS = [claim(n, customer_id=n) for n in range(2_000)]
CUSTOMERS = [customer(n) for n in range(1, 2_000)]


@pytest.fixture
def keys_too_large(as_if_large, monkeypatch):
    for module in (joins, key_filter):
        monkeypatch.setattr(module, "SMALL_TABLE_LIMIT", -1)


def dimensions(spark, customers=CUSTOMERS):
    return frame(spark, "customers", customers), frame(
        spark, "products", [product("AUTO")]
    )


@pytest.fixture
def fact(spark, tmp_path):
    fact_table = MonthlyFact(spark, tmp_path / "fact")
    fact_table.store(frame(spark, "claims", CLAIMS), *dimensions(spark))
    return fact_table


def assert_matches_full_rebuild(fact, claims, customers=CUSTOMERS):
    spark = fact.spark
    rebuilt_df = join_dimensions(
        frame(spark, "claims", claims), *dimensions(spark, customers)
    )
    assert_same_rows(fact.read().drop("claim_month").collect(), rebuilt_df.collect())


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_saturated_bloom_filter_preserves_join_results(
    spark, keys_too_large, monkeypatch, kind
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", 1)
    df = create_dataframe(
        spark, "id bigint", [(n,) for n in [None, 3, *range(-500, 500)]]
    )
    keys = [None, 3, *range(-3_000, 3_000, 3)]
    dimension_df = create_dataframe(
        spark, f"id {kind}, size int", [(key, n) for n, key in enumerate(keys)]
    )
    bloom_join = key_filter.BloomFilterJoin(df, dimension_df, "id")
    is_odd = col("size") % 2 == 1
    for how in ("left", "left_semi", "left_anti"):
        expected_df = joins.join_on(df, dimension_df, ["id"], how, where=is_odd)
        assert_same_rows(
            bloom_join.join(df, how, is_odd).collect(), expected_df.collect()
        )


def test_customer_refresh_shuffles_only_affected_rows(
    spark, fact, keys_too_large, tmp_path
):
    updated_customers = [customer(n, tier=None) for n in range(20)]
    with measured(spark, tmp_path) as metrics:
        assert fact.apply_customers(frame(spark, "customers", updated_customers)) == {
            "2023-06"
        }
    assert 0 < sum(metrics.shuffles("customer_id")) < 200
    assert_matches_full_rebuild(fact, CLAIMS, updated_customers + CUSTOMERS[19:])


def test_consecutive_refreshes_shuffle_only_updated_claims(
    spark, fact, keys_too_large, tmp_path
):
    for sequence, claim_date in enumerate(["2023-07-01", "2023-08-01"]):
        updated_claims = [claim(n, claim_date) for n in range(10)]
        updates_df = frame(
            spark,
            "claim_updates",
            [message(sequence, "2025-01-01", row) for row in updated_claims],
        )
        with measured(spark, tmp_path) as metrics:
            fact.apply_claims(updates_df, *dimensions(spark))
        assert 0 < sum(metrics.shuffles("claim_id")) < 200
    assert_matches_full_rebuild(fact, updated_claims + CLAIMS[10:])


def test_new_claims_shuffle_only_matching_customers(
    spark, fact, keys_too_large, tmp_path
):
    new_claims = [
        claim(5_000 + n, customer_id=customer_id)
        for n, customer_id in enumerate([None, 0, 7, 7, 8])
    ]
    updates_df = frame(
        spark, "claim_updates", [message(1, "2025-01-01", row) for row in new_claims]
    )
    with measured(spark, tmp_path) as metrics:
        fact.apply_claims(updates_df, *dimensions(spark))
    assert 0 < sum(metrics.shuffles("customer_id")) < 200
    assert_matches_full_rebuild(fact, CLAIMS + new_claims)
