"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from lossbook.catalog import all_queries
from tests.comparison import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: get_physical_plan(all_queries()[name](spark, sample_dir))


def find_claims_scan(plan):
    return re.search(r"FileScan .*/claims\.parquet.*", plan).group()


def test_fact_broadcasts_product_versions_and_salts_customer_join(plan):
    fact_plan = plan("fact_claims")
    assert re.findall(r"BroadcastHashJoin \[(\w+)", fact_plan) == ["claim_type"]
    assert re.search(r"SortMergeJoin \[customer_id#\w+, _salt", fact_plan)


@pytest.mark.parametrize(
    "name", ["kpi_summary", "product_summary", "risk_summary", "monthly_summary"]
)
def test_marts_without_customers_shuffle_once_and_prune_columns(plan, name):
    mart_plan = plan(name)
    assert len(re.findall(r"\bExchange\b", mart_plan)) == 1
    assert "customer" not in mart_plan and "country" not in find_claims_scan(mart_plan)


@pytest.mark.parametrize(
    "name", ["health_life_portfolio", "property_casualty_portfolio"]
)
def test_portfolio_filters_are_pushed_down_to_claims_scan(plan, name):
    assert "In(claim_type" in find_claims_scan(plan(name))


def test_conformance_partially_aggregates_before_single_shuffle(plan):
    _, before_shuffle = plan("customers_conformed").split("Exchange")
    assert "partial_min" in before_shuffle


def test_top_values_applies_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("top_values"))


def test_audit_sample_shuffles_claims_once(plan):
    _, join_subplan = plan("claim_audit_sample").split("SortMergeJoin")
    assert join_subplan.split("FileScan")[0].count("Exchange") == 1


def test_selection_scans_claims_once_after_histogram(spark, sample_dir):
    caps_df = all_queries()["large_loss_cap"](spark, sample_dir)
    caps_df.collect()
    final_plan, _ = get_physical_plan(caps_df).split("Initial Plan")
    assert len(re.findall(r"FileScan .*claim_amount", final_plan)) == 1
