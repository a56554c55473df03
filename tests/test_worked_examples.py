"""Test queries on small datasets against results computed by hand, independently of any SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from lossbook.catalog import all_queries
from tests.comparison import assert_same_rows
from tests.deliveries import claim, customer, message, product, write_source_tables

day = date.fromisoformat


class Example(NamedTuple):
    tables: dict
    columns: str
    rows: list
    where: str = "true"


def make_change_feed(*entries):
    """Build sequentially numbered 2025 updates from (timestamp without year, record) pairs."""
    return [message(n, f"2025-{ts}", record) for n, (ts, record) in enumerate(entries)]


def make_claims_with_amounts(*amounts, on="2023-06-15", **overrides):
    return [
        claim(n, on, claim_amount=float(amount), **overrides)
        for n, amount in enumerate(amounts)
    ]


def make_claims_with_dates(*timestamps):
    return [claim(n, f"2023-{ts}") for n, ts in enumerate(timestamps)]


def pending(claim_id, **overrides):
    return claim(claim_id, status="PENDING", **overrides)


# Five claims open on 1 March, and one on the 9th. The feed ends on the 11th.
DECISION_UPDATES = make_change_feed(
    *[("03-01", pending(n)) for n in range(5)],
    ("03-09", pending(5)),
    ("03-02", claim(0)),
    ("03-02 12:00", claim(1)),
    ("03-05", claim(2, status="REJECTED")),
    ("03-11", claim(3)),
)
# January has 2 claims reported in the same month and 1 with a one-month lag.
# All 4 new February claims are reported in the same month.
REPORTED_CLAIM_UPDATES = make_change_feed(
    *[("01-20", claim(n, "2025-01-10")) for n in (1, 2)],
    ("02-03", claim(3, "2025-01-31")),
    ("02-04", claim(1, "2025-02-01")),
    *[("02-20", claim(n, "2025-02-10")) for n in (4, 5, 6, 7, 99)],
)
TIER_CHANGES = {
    "customers": [customer(1)],
    "customer_updates": make_change_feed(
        ("01-05", customer(1)),
        ("02-01 08:00", customer(1, tier="BRONZE")),
        ("02-01 09:00", customer(1, tier="SILVER")),
        ("03-01", customer(2, tier=None)),
    ),
}

EXAMPLES = {
    "decision_time_curve": Example(
        {"claim_updates": DECISION_UPDATES},
        "days_waited waiting_claims decided_claims open_claims undecided_share",
        [
            (1, 6, 2, 0, 4 / 6),
            (2, 4, 0, 1, 4 / 6),
            (4, 3, 1, 0, 4 / 9),
            (10, 2, 1, 1, 2 / 9),
        ],
    ),
    "claim_status_transitions": Example(
        {"claim_updates": DECISION_UPDATES * 2},
        "from_status to_status transitions average_hours longest_hours",
        [
            ("PENDING", "APPROVED", 3, 100.0, 240.0),
            ("PENDING", "REJECTED", 1, 96.0, 96.0),
        ],
    ),
    "top_values": Example(
        {"claims": [claim(1, country=code) for code in [*"GGGAAEDCB", None]]},
        "position value row_count",
        [(1, "G", 3), (2, "A", 2), (3, "B", 1), (4, "C", 1), (5, "D", 1)],
        where="column_name = 'country'",
    ),
    "profile_feed_drift": Example(
        {
            "claims": [claim(1, country=code) for code in "AAAB"],
            "claim_updates": make_change_feed(
                *[("01-01", claim(1, country=code)) for code in "AC"]
            ),
        },
        "column_name new_values vanished_values shifted_share",
        [("country", 1, 1, 0.5), ("status", 0, 0, 0.0), ("claim_type", 0, 0, 0.0)],
    ),
    "monthly_trend": Example(
        {
            "claims": make_claims_with_amounts(1, 2, on="2022-01-31")
            + make_claims_with_amounts(10, 20, 30, on="2023-01-01")
        },
        "claim_month claim_rows prior_year_rows yoy_change rolling_12m_rows rolling_12m_amount",
        [("2022-12", 0, None, None, 2, 3.0), ("2023-01", 3, 2, 0.5, 3, 60.0)],
        where="claim_month >= '2022-12'",
    ),
    "loss_ratio_by_product_month": Example(
        {
            "claims": [
                *make_claims_with_amounts(900, on="2022-12-01"),
                *make_claims_with_amounts(500, on="2023-01-01"),
                pending(7),
                claim(None),
            ],
            "products": [product("AUTO")],
        },
        "claim_month estimated_premium approved_amount loss_ratio ytd_loss_ratio",
        [
            ("2022-12", 1000, 900.0, 0.9, 0.9),
            ("2023-01", 1000, 500.0, 0.5, 0.5),
            ("2023-06", 1000, 100.0, 0.1, 0.3),
        ],
    ),
    "claim_surge_days": Example(
        {
            "claims": make_claims_with_dates("01-01") * 35
            + make_claims_with_dates("01-29") * 5
            + make_claims_with_dates("03-01") * 4
        },
        "claim_day claim_rows prior_28d_rows total_claim_amount claimants",
        [(day("2023-01-29"), 5, 35, 500.0, 1)],
    ),
    "pending_backlog_daily": Example(
        {
            "claims": [pending(1), pending(1), pending(None)],
            "claim_updates": make_change_feed(
                ("01-01", claim(1)), ("01-03", pending(1, claim_amount=7.0))
            ),
        },
        "day pending_claims pending_amount",
        [
            (day("2025-01-01"), 1, 100.0),
            (day("2025-01-02"), 1, 100.0),
            (day("2025-01-03"), 2, 107.0),
        ],
    ),
    "top_customers_by_country": Example(
        {
            "claims": [
                *make_claims_with_amounts(60, 40),
                *make_claims_with_amounts(100, customer_id=2),
                *make_claims_with_amounts(101, customer_id=3),
                pending(9),
            ],
            "customers": [customer(1)],
        },
        "position customer_id tier claim_rows approved_amount",
        [(1, 3, None, 1, 101.0), (2, 1, "GOLD", 2, 100.0), (3, 2, None, 1, 100.0)],
    ),
    "customer_concentration": Example(
        {
            "claims": make_claims_with_amounts(10, 10, -5)
            + make_claims_with_amounts(20, customer_id=2)
            + make_claims_with_amounts(60, customer_id=3)
        },
        "position customer_id cumulative_share percentile",
        [(1, 3, 0.6, 34), (2, 1, 0.8, 67), (3, 2, 1.0, 100)],
    ),
    "registration_cohorts": Example(
        {
            "claims": [
                claim(1, "2019-12-31"),
                claim(2, "2020-01-01"),
                *make_claims_with_amounts(5, 6, 7),
            ],
            "customers": [customer(1), customer(2)],
        },
        "cohort_year years_since cohort_customers claim_rows claimants claims_per_customer",
        [(2020, 0, 2, 1, 1, 0.5), (2020, 3, 2, 3, 1, 1.5)],
    ),
    "customer_claim_velocity": Example(
        {
            "claims": make_claims_with_amounts(5, -1, on="2023-01-01")
            + make_claims_with_dates("03-31", "04-01")
        },
        "day_claims claims_90d amount_90d days_since_previous",
        [(2, 2, 5.0, None), (1, 3, 105.0, 89), (1, 2, 200.0, 1)],
    ),
    "claims_by_tier_at_claim_date": Example(
        TIER_CHANGES
        | {
            "claims": [
                claim(1, "2025-01-31 23:59"),
                claim(2, "2025-02-01"),
                claim(3, None),
            ]
        },
        "tier_at_claim current_tier claim_rows",
        [("GOLD", "SILVER", 1), ("SILVER", "SILVER", 1), ("UNKNOWN", "SILVER", 1)],
    ),
    "customer_tier_history": Example(
        TIER_CHANGES,
        "customer_id version tier effective_date end_date is_current",
        [
            (1, 1, "GOLD", None, day("2025-01-31"), False),
            (1, 2, "SILVER", day("2025-02-01"), None, True),
            (2, 1, None, day("2025-03-01"), None, True),
        ],
    ),
    "claim_amount_percentiles": Example(
        {"claims": make_claims_with_amounts(*range(1, 201))},
        "amount_count p50 p90 p99 max_amount tail_mean",
        [(200, 100.0, 180.0, 198.0, 200.0, 199.0)],
    ),
    "claim_amount_outliers": Example(
        {
            "claims": make_claims_with_amounts(*range(1, 19), 45, 45.01)
            + make_claims_with_amounts(1, 1, 1, 1, 999, country="BE")
        },
        "claim_amount peer_rows q1 q3 upper_fence",
        [(45.01, 20, 5.0, 15.0, 45.0)],
    ),
    "large_loss_cap": Example(
        {
            "claims": make_claims_with_amounts(200)
            + make_claims_with_amounts(100, 900, claim_type="HOME")
        },
        "claim_type cap",
        [("AUTO", 190.0), ("HOME", 850.0)],
    ),
    "claim_reporting_triangle": Example(
        {"claims": [claim(99)], "claim_updates": REPORTED_CLAIM_UPDATES},
        "origin_month lag_months reported_claims cumulative_claims cumulative_amount",
        [
            ("2025-01", 0, 2, 2, 200.0),
            ("2025-01", 1, 1, 3, 300.0),
            ("2025-02", 0, 4, 4, 400.0),
        ],
    ),
    "unreported_claims_estimate": Example(
        {"claims": [claim(99)], "claim_updates": REPORTED_CLAIM_UPDATES},
        "origin_month development_factor ultimate_claims unreported_claims",
        [("2025-01", 1.0, 3.0, 0.0), ("2025-02", 1.5, 6.0, 2.0)],
    ),
    "portfolio_cube": Example(
        {
            "claims": [
                *make_claims_with_amounts(10, 20),
                *make_claims_with_amounts(60, country=None, customer_id=2),
            ],
            "customers": [customer(1)],
            "products": [product("AUTO")],
        },
        "level claim_country claim_count average_claim_amount unique_customers",
        [(11, "PT", 2, 15.0, 1), (11, None, 1, 60.0, 1), (15, None, 3, 30.0, 2)],
        where="level IN (11, 15)",
    ),
    "product_change_impact": Example(
        {
            "claims": [claim(1), claim(None)],
            "products": [product("AUTO")],
            "product_drafts": [
                product("AUTO"),
                product("AUTO", version=2, avg_premium=1200),
            ],
        },
        "old_version new_version claim_rows ambiguous_rows old_premium new_premium new_commission",
        [(1, 2, 2, 2, 1000, 1200, 60.0)],
    ),
    "unmatched_product_claims": Example(
        {
            "claims": [claim(0, None), claim(1, claim_type="auto")]
            + [claim(year, f"{year}-12-31") for year in range(2019, 2024)],
            "products": [
                product("AUTO", "2020", "2020-12-31"),
                product("AUTO", "2022", "2022-12-31"),
            ],
        },
        "claim_id reason",
        [
            (0, "NO_DATE"),
            (1, "UNKNOWN_PRODUCT"),
            (2019, "BEFORE_FIRST"),
            (2021, "GAP"),
            (2023, "AFTER_LAST"),
        ],
    ),
    "orphan_claim_recovery": Example(
        {
            "claims": [claim(1, customer_id=n) for n in (1, 2, 2, 3, 4, None)],
            "customers": [
                customer(1),
                *(customer(None, name=f"Customer_{n}") for n in ("2", "3", "04")),
            ],
            "customer_updates": make_change_feed(
                ("02-01", customer(2)), ("01-01", customer(2))
            ),
        },
        "customer_id claim_rows first_update_at named_records recovery",
        [
            (2, 2, datetime(2025, 1, 1), 1, "LATE_RECORD"),
            (3, 1, None, 1, "CANONICAL_NAME"),
            (4, 1, None, 0, "NONE"),
        ],
    ),
    "suspected_duplicate_claims": Example(
        {
            "claims": make_claims_with_dates("01-01", "01-02", "01-09", "01-16 00:01")
            * 2
        },
        "claim_id previous_claim_id",
        [(1, 0), (2, 1)],
    ),
    "portfolio_cost_bridge": Example(
        {
            "claims": make_claims_with_amounts(100, on="2022-05-01")
            + make_claims_with_amounts(300, on="2022-05-01", country="BE")
            + make_claims_with_amounts(330, 330, country="BE")
            + make_claims_with_amounts(250, country="NL"),
            "products": [product("AUTO")],
        },
        "portfolio claim_year volume_effect mix_effect severity_effect",
        [("property_casualty", 2023, 200.0, 200.0, 110.0)],
    ),
    "claims_month_end_close": Example(
        {
            "claims": [claim(1), pending(2), claim(3, status="REJECTED"), claim(None)],
            "claim_updates": make_change_feed(
                ("01-05", claim(1, claim_amount=130.0)),
                ("01-06", claim(2, status="REJECTED")),
                ("01-07", pending(4, claim_amount=7.0)),
                ("03-01", claim(3, claim_amount=50.0)),
            ),
        },
        "opening_amount new_amount released_amount reinstated_amount revised_amount closing_amount",
        [
            (300.0, 7.0, -100.0, 0.0, 30.0, 237.0),
            (237.0, 0.0, 0.0, 0.0, 0.0, 237.0),
            (237.0, 0.0, 0.0, 50.0, 0.0, 287.0),
        ],
    ),
    "claims_star_schema": Example(
        {
            "claims": [claim(1), claim(2, "2023-06-17", customer_id=9), claim(3, None)],
            "customers": [customer(5), customer(1)],
            "products": [product("AUTO")],
        },
        "dimension member_key customer_id claim_rows",
        [("customer", 0, None, 1), ("customer", 1, 1, 2), ("customer", 2, 5, 0)]
        + [("product", 0, None, 1), ("product", 1, None, 2)]
        + [
            ("calendar", key, None, row_count)
            for key, row_count in enumerate([1, 1, 0, 1])
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the example queries on four threads and return their futures, keyed by query name."""
    base_dir = tmp_path_factory.mktemp("examples")
    queries = all_queries()

    def run_example(name):
        tables, columns, _, predicate = EXAMPLES[name]
        result_df = queries[name](spark, write_source_tables(base_dir / name, **tables))
        return result_df.filter(predicate).select(columns.split()).collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_example, name) for name in EXAMPLES}


@pytest.mark.parametrize("example", EXAMPLES)
def test_query_returns_expected_rows(results, example):
    assert_same_rows(results[example].result(), EXAMPLES[example].rows)
