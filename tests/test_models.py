"""The models: accuracy on held-out rows, no leaks from them, and sane answers without data."""

import math
import random
from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from lossbook.models import balancing, queries, relativities
from lossbook.rules import DEFAULT_RULES
from lossbook.runtime.session import run_concurrently
from lossbook.sources.tables import Tables
from lossbook.sql_definitions import get_sql_definition
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.deliveries import (
    claim,
    customer,
    product,
    create_dataframe,
    write_source_tables,
)


def area_under_roc(scores, positive):
    hits, misses = positive.sum(), (~positive).sum()
    return (scores.rank()[positive].sum() - hits * (hits + 1) / 2) / (hits * misses)


def read_table_rows(data_dir, table):
    return run_sql(data_dir, f"FROM {table}").to_pylist()


class TestHeldOutAccuracy:
    def test_approval(self, spark, sample_dir):
        scored = queries.claim_approval_model(spark, sample_dir).toPandas()
        decided = scored[scored.status.isin(["APPROVED", "REJECTED"])]
        approved = decided.status == "APPROVED"
        assert area_under_roc(decided.approval_probability, approved) >= 0.68
        assert decided.approval_probability.mean() == pytest.approx(
            approved.mean(), abs=0.03
        )

    def test_severity_beats_the_median_of_the_type(self, spark, sample_dir):
        medians = """
            SELECT claim_type, median(claim_amount) AS baseline
            FROM claims WHERE claim_date < '2024-01-01' AND claim_amount > 0 GROUP BY ALL
        """
        scored = queries.claim_severity_model(spark, sample_dir).toPandas()
        scored = scored[scored.claim_amount > 0].merge(
            run_sql(sample_dir, medians).to_pandas()
        )
        model, baseline = (
            np.abs(np.log(scored[name] / scored.claim_amount)).mean()
            for name in ("predicted_amount", "baseline")
        )
        assert model <= 0.96 * baseline

    def test_frequency(self, spark, sample_dir):
        scored = queries.claim_frequency_model(spark, sample_dir).toPandas()
        assert area_under_roc(scored.expected_claims, scored.actual_claims > 0) >= 0.70
        for accounts in (
            scored[scored.prior_claims < 50],
            scored[scored.prior_claims >= 50],
        ):
            actual = accounts.actual_claims.sum()
            assert accounts.expected_claims.sum() == pytest.approx(actual, rel=0.2)

    def test_tiers_beat_the_most_common_one(self, spark, sample_dir):
        scored = queries.customer_tier_imputation(spark, sample_dir).toPandas()
        known = scored[scored.tier.isin(DEFAULT_RULES.customer_tiers)]
        most_common = known.tier.value_counts(normalize=True).max()
        assert (known.tier == known.predicted_tier).mean() >= most_common + 0.15

    def test_forecast_beats_last_years_mean(self, spark, sample_dir):
        means = "SELECT claim_type, count(*) / 12 AS flat FROM claims WHERE year(claim_date) = 2023"
        forecast = queries.monthly_claims_forecast(spark, sample_dir).toPandas()
        forecast = forecast.merge(
            run_sql(sample_dir, f"{means} GROUP BY ALL").to_pandas()
        )
        model, flat = (
            (forecast[name] - forecast.actual_claims).abs().sum()
            for name in ("forecast_claims", "flat")
        )
        assert len(forecast) == 48 and model <= 0.8 * flat

    def test_segments_are_compact_and_settled(self, spark, sample_dir):
        found = queries.customer_segments(spark, sample_dir).toPandas()
        measures = found[["claim_rows", "average_claim_amount", "lifetime_value"]]
        points = np.log1p(measures.fillna(0).clip(lower=0).to_numpy())
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(found.segment) == set(range(5))
        means = np.array(
            [points[found.segment == segment].mean(axis=0) for segment in range(5)]
        )
        distances = ((points[:, None] - means) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == found.segment).mean() >= 0.95
        assert distances[found.index, found.segment].sum() <= 0.45 * (points**2).sum()


PREDICTIONS = {
    queries.claim_approval_model: ["claim_id", "approval_probability"],
    queries.claim_severity_model: ["claim_id", "predicted_amount"],
    queries.claim_frequency_model: ["customer_id", "expected_claims"],
    queries.monthly_claims_forecast: ["claim_type", "claim_month", "forecast_claims"],
    queries.customer_tier_imputation: ["customer_id", "predicted_tier"],
}


@pytest.mark.parametrize("query", PREDICTIONS, ids=lambda query: query.__name__)
def test_held_out_outcomes_do_not_reach_the_predictions(
    spark, small_dir, tmp_path, query
):
    claims, customers = read_table_rows(small_dir, "claims"), read_table_rows(
        small_dir, "customers"
    )
    original = write_source_tables(
        tmp_path / "original", claims=claims, customers=customers
    )
    held_out = [
        row for row in claims if row["claim_date"] and row["claim_date"].year >= 2024
    ]
    if query is queries.customer_tier_imputation:
        for row in customers:
            if (
                row["registration_date"] is None
                or row["registration_date"].year >= 2022
            ):
                row["tier"] = "PLATINUM"
    elif "claim_id" in PREDICTIONS[query]:
        outcome = (
            {"status": "REJECTED"}
            if "approval" in query.__name__
            else {"claim_amount": 1e7}
        )
        for row in held_out:
            row.update(outcome)
    else:
        claims += held_out * 3
    altered = write_source_tables(
        tmp_path / "altered", claims=claims, customers=customers
    )
    runs = run_concurrently(
        spark, {data: partial(query, spark, data) for data in (original, altered)}
    )
    before, after = (result.select(PREDICTIONS[query]) for result in runs.values())
    assert_same_rows(before.collect(), after.collect())


@pytest.fixture(scope="module", params=["awkward", "no history", "one example"])
def difficult_dir(request, awkward_dir, tmp_path_factory):
    if request.param == "awkward":
        return awkward_dir
    blank = dict.fromkeys(
        ["customer_id", "claim_type", "claim_amount", "status", "country"]
    )
    claims = [claim(1, "2024-02-01"), claim(2, "9999-12-31", claim_amount=1e300)]
    claims.append(claim(None, "2024-01-01", **blank))
    customers = [
        customer(1, tier=None),
        customer(2, registration_date=None, lifetime_value=None),
    ]
    if request.param == "one example":
        claims.append(claim(3, "2023-12-31 23:59"))
        customers.append(customer(3))
    return write_source_tables(
        tmp_path_factory.mktemp("difficult"), claims=claims, customers=customers
    )


def test_predictions_are_complete_and_in_range_on_difficult_data(spark, difficult_dir):
    claims = Tables(spark, difficult_dir).claims
    later = claims.where(F.year("claim_date") >= 2024).count()

    models = [*PREDICTIONS, queries.claim_anomaly_scores, queries.customer_segments]
    fitted = run_concurrently(
        spark, {q.__name__: partial(q, spark, difficult_dir) for q in models}
    )

    def predicted(query, column=None):
        column = column or PREDICTIONS[query][-1]
        return [row[column] for row in fitted[query.__name__].collect()]

    def are_finite(values, count, lowest=0.0, highest=math.inf):
        return len(values) == count and all(
            lowest <= value < highest for value in values
        )

    assert are_finite(
        predicted(queries.claim_approval_model), later, highest=math.nextafter(1, 2)
    )
    assert are_finite(predicted(queries.claim_severity_model), later, lowest=0.01)
    assert are_finite(predicted(queries.monthly_claims_forecast), 48)
    assert are_finite(
        predicted(queries.claim_anomaly_scores, "anomaly_score"), claims.count()
    )
    frequencies = predicted(queries.claim_frequency_model)
    assert frequencies and are_finite(frequencies, len(frequencies))
    tiers = set(predicted(queries.customer_tier_imputation))
    assert tiers and tiers <= set(DEFAULT_RULES.customer_tiers)
    segments = set(predicted(queries.customer_segments, "segment"))
    assert segments and segments <= set(range(5))


class TestRelativities:
    SCHEMA = "claim_type string, claim_country string, customer_tier string, claim_rows bigint"

    @pytest.mark.parametrize("delivery", ["sample_dir", "awkward_dir"])
    def test_fitted_amounts_balance_on_every_level(self, spark, request, delivery):
        self.assert_balanced(
            queries.severity_relativities(spark, request.getfixturevalue(delivery))
        )

    def assert_balanced(self, fitted):
        cells = fitted.toPandas()
        totals = cells[["actual_average", "fitted_average"]].mul(
            cells.claim_rows, axis=0
        )
        for dimension in relativities.DIMENSIONS:
            levels = totals.groupby(cells[dimension], dropna=False).sum()
            np.testing.assert_allclose(
                levels.fitted_average, levels.actual_average, rtol=1e-10
            )

    def assert_recovers_a_product(self, spark, sizes):
        """Averages that are products of factors must be fitted exactly."""
        factor = {
            "a": 900.0,
            "b": 40.0,
            "c": 7.0,
            "x": 1,
            "y": 2.5,
            "z": 0.3,
            None: 0.8,
            "G": 1.9,
        }
        rows = [
            (*cell, n, n * math.prod(map(factor.get, cell)))
            for cell, n in sizes.items()
        ]
        cells = create_dataframe(spark, f"{self.SCHEMA}, amount double", rows)
        factors = relativities.fit_relativities(cells)
        fitted = relativities.compute_fitted_averages(cells, factors).toPandas()
        assert len(fitted) == len(rows)
        np.testing.assert_allclose(
            fitted.fitted_average, fitted.actual_average, rtol=1e-7
        )

    def test_barely_connected_and_isolated_levels_are_solved(self, spark):
        cells = {("a", "x", "G"): 10**6, ("b", "y", "G"): 10**6, ("a", "y", "G"): 1}
        self.assert_recovers_a_product(spark, cells | {("c", "z", None): 3})

    def test_thousands_of_rare_levels_balance(self, spark):
        rng = np.random.default_rng(0)
        drawn = [
            rng.integers(*span, size=6_000) for span in [(0, 5), (5, 900), (900, 5_000)]
        ]
        rows = rng.choice([1, 1, 1, 10_000], size=6_000)
        totals = rows * rng.lognormal(7, 1, size=6_000)
        columns = [column.tolist() for column in (*np.array(drawn, str), rows, totals)]
        cells = create_dataframe(spark, f"{self.SCHEMA}, amount double", zip(*columns))
        self.assert_balanced(
            relativities.compute_fitted_averages(
                cells, relativities.fit_relativities(cells)
            )
        )

    def test_dense_blocks_joined_by_one_claim_are_solved(self, spark):
        """These have more pairs of levels than are ever collected."""
        rng = np.random.default_rng(0)
        side = 3 * balancing.PAIRS_PER_LEVEL
        factors = rng.lognormal(0, 1, size=(2, 2 * side)).tolist()
        blocks = [range(side), range(side, 2 * side)]
        sizes = {
            (a, b): int(rng.integers(1, 200))
            for block in blocks
            for a in block
            for b in block
        }
        rows = [
            (str(a), str(b), None, n, n * factors[0][a] * factors[1][b])
            for (a, b), n in (sizes | {(0, side): 1}).items()
        ]
        cells = create_dataframe(spark, f"{self.SCHEMA}, amount double", rows)
        fitted = relativities.compute_fitted_averages(
            cells, relativities.fit_relativities(cells)
        ).toPandas()
        np.testing.assert_allclose(
            fitted.fitted_average, fitted.actual_average, rtol=1e-7
        )

    def test_a_nearly_balanced_table_is_solved(self, spark):
        cells = {(t, c, k): 50 for t in "ab" for c in "xy" for k in ("G", None)}
        self.assert_recovers_a_product(spark, cells | {("a", "x", "G"): 60})


class TestNothingIsCutOff:
    def test_each_of_sixty_countries_has_its_own_effect(self, spark, tmp_path):
        claims = []
        for n in range(60):
            status = ("REJECTED", "APPROVED")[n % 2]
            amount = (1e3, 1e5, 1e4)[n % 3]
            usual = {"country": f"C{n}", "status": status, "claim_amount": amount}
            claims += [
                claim(n, "2024-06-01", **usual),
                *[claim(None, **usual)] * (300 - n),
            ]
        data_dir = write_source_tables(tmp_path, claims=claims)
        for row in queries.claim_severity_model(spark, data_dir).collect():
            assert row.predicted_amount == pytest.approx(row.claim_amount, rel=0.05)
        for row in queries.claim_approval_model(spark, data_dir).collect():
            assert row.approval_probability == pytest.approx(row.claim_id % 2, abs=0.05)

    def test_expected_claims_change_smoothly_and_remember_old_claims(
        self, spark, tmp_path
    ):
        claims = [
            claim(1, f"{2018 + n % 6}-07-01", customer_id=100 + n % 400)
            for n in range(900)
        ]
        claims += [claim(1, "2018-07-01", customer_id=1)] * 40
        for count in range(2, 81):
            claims += [claim(1, "2022-07-01", customer_id=count)] * count
        customers = [
            customer(n, registration_date=date(2015, 1, 1)) for n in range(500)
        ]
        data_dir = write_source_tables(tmp_path, claims=claims, customers=customers)
        scored = queries.claim_frequency_model(spark, data_dir)
        expected = dict(scored.select("customer_id", "expected_claims").collect())
        assert all(0.97 < expected[n + 1] / expected[n] < 1.1 for n in range(20, 80))
        assert expected[1] > 5 * expected[0] > 0

    def test_the_forecast_uses_old_years_but_is_not_upset_by_stray_claims(
        self, spark, tmp_path
    ):
        def year_of(year, per_month):
            return [
                claim(1, f"{year}-{m:02}-{d + 1:02}")
                for m in range(1, 13)
                for d in range(per_month)
            ]

        def yearly_forecast(name, older):
            claims = older + [
                row for year in range(2019, 2024) for row in year_of(year, 10)
            ]
            data_dir = write_source_tables(tmp_path / name, claims=claims)
            forecast = queries.monthly_claims_forecast(spark, data_dir)
            return forecast.agg(F.sum("forecast_claims")).first()[0]

        strays = [claim(1, "0001-01-01"), claim(1, "2018-03-01")]
        assert yearly_forecast("strays", strays) == pytest.approx(120, rel=0.002)
        assert yearly_forecast("busier", year_of(2018, 20)) < 119


EXACT_COLUMNS = {
    queries.claim_frequency_model: """
        SELECT customer_id, count(*) FILTER (year(claim_date) < 2024) AS prior_claims,
               count(*) FILTER (year(claim_date) = 2024) AS actual_claims
        FROM conformed LEFT JOIN claims USING (customer_id)
        WHERE year(registration_date) < 2024 GROUP BY ALL""",
    queries.customer_tier_imputation: """
        SELECT customer_id, tier FROM conformed
        WHERE (tier IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM')
               AND year(registration_date) < 2022) IS NOT TRUE""",
    queries.customer_segments: """
        SELECT customer_id, count(*) AS claim_rows, avg(claim_amount) AS average_claim_amount,
               lifetime_value
        FROM conformed JOIN claims USING (customer_id) WHERE claim_amount > 0 GROUP BY ALL""",
    queries.severity_relativities: """
        SELECT claim_type, claims.country AS claim_country,
               coalesce(tier, 'UNKNOWN') AS customer_tier,
               count(*) AS claim_rows, avg(claim_amount) AS actual_average
        FROM claims LEFT JOIN conformed USING (customer_id) WHERE claim_amount > 0 GROUP BY ALL""",
}


@pytest.mark.parametrize("query", EXACT_COLUMNS, ids=lambda query: query.__name__)
def test_exact_columns_equal_the_data(spark, awkward_dir, query):
    conformed = get_sql_definition("customers_conformed")
    statement = f"WITH conformed AS ({conformed}) {EXACT_COLUMNS[query]}"
    columns = run_sql(awkward_dir, statement).column_names
    assert_matches_sql(
        query(spark, awkward_dir).select(columns), awkward_dir, statement
    )


def test_planted_anomalies_come_first_and_name_their_signal(spark, tmp_path):
    rng = random.Random(0)

    def ordinary(claim_id, on=None, **changes):
        on = on or str(date(rng.randrange(2021, 2025), rng.randrange(1, 13), 15))
        usual = {
            "customer_id": rng.randrange(300),
            "claim_amount": rng.lognormvariate(7, 0.5),
        }
        return claim(claim_id, on, **usual | changes)

    claims = [ordinary(n) for n in range(2_000)]
    claims += [ordinary(n, customer_id=0) for n in range(1_000)]
    claims += [
        ordinary(-1, claim_amount=150_000.0),
        ordinary(-2, "2019-05-05", country="BE"),
    ]
    claims += [ordinary(-3, "2023-05-05", customer_id=299) for _ in range(12)]
    customers = list(map(customer, range(300)))
    products = [product("AUTO")] * 2
    data_dir = write_source_tables(
        tmp_path, claims=claims, customers=customers, products=products
    )

    scored = (
        queries.claim_anomaly_scores(spark, data_dir)
        .sort(desc("anomaly_score"))
        .collect()
    )
    assert len(scored) == len(claims)
    top = {(row.claim_id, row.main_signal) for row in scored[:14]}
    assert top == {(-1, "peer_amount"), (-2, "circumstances"), (-3, "burst")}
