"""Tests for customer conformance, product version resolution and marts on small datasets."""

from datetime import date

import pytest
from pyspark.sql.functions import upper

from lossbook.marts import portfolios
from lossbook.marts.definitions import build_marts_from_fact
from lossbook.operators import joins
from lossbook.plans.customers import conform_customers
from lossbook.plans.fact import build_fact
from lossbook.plans.queries import fact_claims
from lossbook.profiling.customer_keys import audit_conformance
from lossbook.quality import profiles
from lossbook.sql_definitions import get_sql_definition
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.deliveries import claim, customer, frame, product, create_dataframe


def build_fact_from_rows(spark, claims, customers=(), products=()):
    tables = {"claims": claims, "customers": customers, "products": products}
    return build_fact(*(frame(spark, table, rows) for table, rows in tables.items()))


class TestConformance:
    BEST_FIRST = [
        {"lifetime_value": 5.0, "country": "BE", "tier": "GOLD"},
        {"lifetime_value": 5.0, "country": "BE", "tier": None},
        {"lifetime_value": 5.0, "country": "PT", "tier": "BRONZE"},
        {"lifetime_value": 5.0, "country": None},
        {"lifetime_value": -1.0},
        {"lifetime_value": None},
        {"registration_date": date(2019, 1, 1)},
        {"registration_date": None},
        {"name": "Zed", "registration_date": date(2024, 1, 1)},
        {"name": "abe", "registration_date": date(2024, 1, 1)},
        {"name": None, "registration_date": date(2025, 1, 1)},
    ]

    def test_keeps_highest_ranked_record_regardless_of_input_order(self, spark):
        ranking = self.BEST_FIRST
        records = [
            customer(n, **fields) for n in range(len(ranking)) for fields in ranking[n:]
        ]
        expected = [
            customer(n, **best_fields).values() for n, best_fields in enumerate(ranking)
        ]
        for rows in (records, records[::-1] * 2 + [customer(None)]):
            conformed_df = conform_customers(frame(spark, "customers", rows))
            assert_same_rows(conformed_df.collect(), expected)
            assert_same_rows(conform_customers(conformed_df).collect(), expected)

    def test_preserves_extra_columns_of_selected_record(self, spark):
        customers_df = frame(spark, "customers", [customer(1), customer(1, name="Ana")])
        conformed_df = conform_customers(customers_df.withColumn("note", upper("name")))
        assert conformed_df.first().note == "CUSTOMER_1"

    def test_audit_detects_missing_duplicate_and_null_ids(self, spark):
        raw_df = frame(spark, "customers", map(customer, [1, 1, 2, 3, None]))
        invalid_df = frame(spark, "customers", map(customer, [1, 1, None]))
        audit = audit_conformance(raw_df, invalid_df).first()
        assert (audit.lost_ids, audit.clean_duplicate_ids, audit.clean_null_ids) == (
            2,
            1,
            1,
        )


class TestVersions:
    def test_bounds_are_inclusive_and_gaps_match_nothing(self, spark):
        versions = [
            product("AUTO", "2020-01-01 12:00:00", "2020-12-31"),
            product(
                "AUTO",
                "2021-02-01",
                "until further notice",
                version=2,
                is_current=False,
            ),
        ]
        expected = {
            "2019-12-31 23:59": None,
            "2020-01-01 00:00": 1,
            "2020-12-31 23:59": 1,
            "2021-01-15": None,
            "2090-01-01": 2,
            None: None,
        }
        fact_df = build_fact_from_rows(
            spark, [claim(n, ts) for n, ts in enumerate(expected)], products=versions
        )
        actual = [row.product_version for row in fact_df.orderBy("claim_id").collect()]
        assert actual == list(expected.values())

    def test_overlapping_versions_duplicate_claim_rows(self, spark):
        versions = [
            product("AUTO", end="2023-06-15"),
            product("AUTO", "2023-06-15", version=2),
        ]
        assert (
            build_fact_from_rows(
                spark, [claim(1, "2023-06-15")], products=versions
            ).count()
            == 2
        )

    def test_fact_matches_sql_without_broadcast_join(
        self, spark, sample_dir, as_if_large, monkeypatch
    ):
        monkeypatch.setattr(joins, "SMALL_TABLE_LIMIT", 0)
        fact_df = fact_claims(spark, sample_dir)
        assert "Broadcast" not in get_physical_plan(fact_df)
        assert_matches_sql(fact_df, sample_dir, get_sql_definition("fact_claims"))

    def test_open_ended_overlaps_are_counted_separately(self, spark):
        versions = [product("AUTO"), product("AUTO", "2022-01-01", version=2)]
        profile = profiles.products_profile(frame(spark, "products", versions)).first()
        assert (profile.overlapping_product_versions, profile.open_ended_overlaps) == (
            0,
            1,
        )

    def test_flagged_products_require_exactly_one_current_version(self, spark):
        flags = {
            "none": [False],
            "one": [True, None],
            "two": [True, True],
            "unflagged": [None],
        }
        versions = [
            product(code, is_current=flag) for code in flags for flag in flags[code]
        ]
        profile = profiles.products_profile(frame(spark, "products", versions)).first()
        assert profile.products_with_invalid_current_version_count == 2


def test_each_duplicate_id_is_counted_once_including_null(spark):
    claims_df = frame(spark, "claims", map(claim, [1, 1, 1, 2, None, None]))
    assert profiles.profile_claims(claims_df).first().duplicate_claim_ids == 2


class TestMarts:
    def test_estimates_are_derived_from_claim_count(self, spark):
        marts = build_marts_from_fact(
            build_fact_from_rows(
                spark, [claim(1), claim(2)], products=[product("AUTO")]
            )
        )
        row = marts["property_casualty_portfolio"].first()
        assert (row.estimated_premium, row.estimated_commission) == (2_000, 100.0)

    def test_unmatched_claim_is_excluded_from_portfolio_and_grouped_under_null_product(
        self, spark
    ):
        claims = [claim(1, "2019-01-01", claim_type="HEALTH")]
        marts = build_marts_from_fact(
            build_fact_from_rows(spark, claims, products=[product("HEALTH")])
        )
        assert marts["health_life_portfolio"].isEmpty()
        (row,) = marts["product_summary"].collect()
        assert (row.product_code, row.claim_count) == (None, 1)

    def test_lifetime_value_is_weighted_by_claims(self, spark):
        claims = [claim(1), claim(2), claim(3), claim(4, customer_id=2)]
        customers = [
            customer(1, lifetime_value=100.0),
            customer(2, lifetime_value=500.0),
        ]
        row = build_marts_from_fact(build_fact_from_rows(spark, claims, customers))[
            "customer_tier_summary"
        ].first()
        assert (row.average_customer_lifetime_value, row.claims_per_customer) == (
            200.0,
            2.0,
        )

    def test_null_claim_ids_count_towards_approved_but_not_total_claims(self, spark):
        row = build_marts_from_fact(
            build_fact_from_rows(spark, [claim(1), claim(None)])
        )["kpi_summary"].first()
        assert (row.total_claims, row.approved_claims, row.approval_rate) == (
            1,
            2,
            200.0,
        )

    def test_rollups_divide_sums_instead_of_averaging_rates(self, spark):
        schema = "customer_tier string, claim_count bigint, approved_claims bigint"
        mart_df = create_dataframe(spark, schema, [("GOLD", 1, 1), ("GOLD", 9, 0)])
        assert (
            portfolios.by_category({"health_life": mart_df}).first().approval_rate
            == 10.0
        )
