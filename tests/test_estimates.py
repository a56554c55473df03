"""Tests that sketches and the audit sample match exact results within their error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from lossbook.analytics import queries
from lossbook.sql_definitions import get_sql_definition
from tests.comparison import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_sql_rows(data_dir, statement, *keys):
    groups = defaultdict(list)
    for row in run_sql(data_dir, statement).to_pylist():
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def approx_distinct_customers(rows):
    return pytest.approx(
        len({row["customer_id"] for row in rows} - {None}), rel=0.05, abs=2
    )


def test_distinct_claimants_per_tier_and_country(spark, data_dir):
    claims_sql = f"SELECT *, coalesce(tier, 'UNKNOWN') AS t FROM ({get_sql_definition('claims_enriched')})"
    groups = group_sql_rows(data_dir, claims_sql, "t", "claim_country")
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_unique_customers(spark, data_dir).collect()
    }
    assert actual == {
        key: (len(rows), approx_distinct_customers(rows))
        for key, rows in groups.items()
    }


def test_rolling_claimants_span_twelve_calendar_months(spark, data_dir):
    claims_sql = """
        SELECT claim_type, customer_id, strftime(claim_date, '%Y-%m') AS month
        FROM claims WHERE customer_id IS NOT NULL AND claim_date IS NOT NULL
    """
    groups = group_sql_rows(data_dir, claims_sql, "claim_type", "month")

    def get_trailing_year_rows(claim_type, month):
        cutoff_month = f"{int(month[:4]) - 1}{month[4:]}"
        keys = [
            key
            for key in groups
            if key[0] == claim_type and cutoff_month < key[1] <= month
        ]
        return [row for key in keys for row in groups[key]]

    actual = queries.approx_rolling_claimants(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        key: (
            len(rows),
            approx_distinct_customers(rows),
            approx_distinct_customers(get_trailing_year_rows(*key)),
        )
        for key, rows in groups.items()
    }


def test_quantiles_are_observed_amounts_within_half_percent_rank_error(spark, data_dir):
    claims_sql = "FROM claims WHERE claim_amount IS NOT NULL"
    groups = group_sql_rows(data_dir, claims_sql, "claim_type", "country")
    actual = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == dict.fromkeys(groups, 6)
    for row in actual:
        amounts = np.array([claim["claim_amount"] for claim in groups[row[:2]]])
        quantile = row.percentile / 100
        count = len(amounts)
        assert row.amount_count == count and row.amount in amounts
        assert (amounts < row.amount).sum() <= (quantile + 0.005) * count + 1
        assert (amounts <= row.amount).sum() >= (quantile - 0.005) * count - 1


def test_audit_sample_is_representative_of_each_stratum(spark, data_dir):
    strata = group_sql_rows(data_dir, "FROM claims", "claim_type", "status")
    samples = defaultdict(list)
    for row in queries.claim_audit_sample(spark, data_dir).collect():
        samples[row.claim_type, row.status].append(row)
    assert samples.keys() == strata.keys()

    for key, stratum in strata.items():
        sample = samples[key]
        assert len(sample) == math.ceil(len(stratum) / 50)
        assert {row[7:] for row in sample} == {
            (len(stratum), len(stratum) / len(sample))
        }
        assert not Counter(row[:7] for row in sample) - Counter(
            tuple(r.values()) for r in stratum
        )
        for column in ("claim_id", "claim_date", "claim_amount"):
            sample_values, stratum_values = (
                sorted(row[column] for row in rows if row[column] is not None)
                for rows in (sample, stratum)
            )
            sample_cdf = np.searchsorted(sample_values, stratum_values, "right") / len(
                sample
            )
            stratum_cdf = np.searchsorted(
                stratum_values, stratum_values, "right"
            ) / len(stratum)
            assert np.all(
                np.abs(sample_cdf - stratum_cdf) <= 3 / math.sqrt(len(sample))
            )
