"""Tests for queries against their SQL definitions on sample, edge-case and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from lossbook.catalog import all_queries
from lossbook.runtime.session import overridden
from lossbook.sql_definitions import get_sql_definition
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.deliveries import LARGE_TABLE_CONF

QUERIES = all_queries()

# Sampling, approximate and model queries. Other test modules check their error bounds.
QUERIES_WITHOUT_SQL = {
    "annual_loss_simulation",
    "approx_amount_quantiles",
    "approx_rolling_claimants",
    "approx_unique_customers",
    "claim_anomaly_scores",
    "claim_approval_model",
    "claim_audit_sample",
    "claim_frequency_model",
    "claim_severity_model",
    "customer_probabilistic_linkage",
    "customer_segments",
    "customer_tier_imputation",
    "monthly_claims_forecast",
    "severity_relativities",
}


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, data_dir, get_sql_definition(name))


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def outcomes(request, spark):
    """Check the selected queries on one dataset, four at a time, and return completed futures."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    query_names = [
        case["name"] for case in cases if case.get("outcomes") == request.param
    ]
    conf_overrides = LARGE_TABLE_CONF if request.param == "awkward_dir" else {}
    with overridden(spark, conf_overrides), ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check, spark, name, data_dir) for name in query_names}


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_queries_without_sql_handle_empty_input(spark, empty_dir, name):
    expected_count = 48 if name == "monthly_claims_forecast" else 0
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_count


def test_unknown_definition_raises_error_with_name():
    with pytest.raises(KeyError, match="no_such_result"):
        get_sql_definition("no_such_result")
