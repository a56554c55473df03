"""Tests for the money, ratio, date, name and hashing column functions."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import count_distinct

from lossbook.functions import dates, money
from lossbook.functions.hashing import row_hash
from lossbook.functions.names import id_in_canonical_name
from lossbook.functions.ratios import percentage
from tests.deliveries import create_dataframe


def evaluate_expression(spark, schema, rows, expression):
    return [
        value
        for (value,) in create_dataframe(spark, schema, rows)
        .select(expression)
        .collect()
    ]


def test_money_sums_are_exact_under_any_partitioning(spark):
    rng = random.Random(0)
    amounts = [Decimal(rng.randrange(-(10**5), 10**9)) / 100 for _ in range(5_000)]
    df = create_dataframe(
        spark, "amount double", [(float(amount),) for amount in amounts]
    )
    totals = {
        df.repartition(n).agg(money.money_sum("amount")).first()[0] for n in (1, 3, 7)
    }
    assert totals == {float(sum(amounts))}


def test_money_sums_preserve_fractional_cents_and_large_amounts(spark):
    total = money.money_sum("amount")
    assert evaluate_expression(spark, "amount double", [(0.004,)] * 10, total) == [
        pytest.approx(0.04)
    ]
    assert evaluate_expression(spark, "amount double", [(1e40,)] * 2, total) == [
        pytest.approx(2e40)
    ]


def test_rounded_cents_round_half_away_from_zero(spark):
    rows = [(1.005,), (-1.005,), (0.1 + 0.2,), (19.99,), (None,)]
    actual = evaluate_expression(
        spark, "amount double", rows, money.rounded_cents("amount")
    )
    assert actual == [101, -101, 30, 1999, None]


def test_percentage_rounds_double_value_half_up(spark):
    cases = {
        (1, 32): 3.13,
        (23, 160): 14.37,
        (99, 288): 34.38,
        (2, 1): 200.0,
        (3, 0): 0.0,
    }
    actual = evaluate_expression(
        spark, "part bigint, whole bigint", cases, percentage("part", "whole")
    )
    assert actual == list(cases.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_iso_date_returns_date_or_null_without_raising(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "2021-04-09": date(2021, 4, 9),
        "\t2021-4-9\n": date(2021, 4, 9),
        "2021-04-09T23:30:00-11:00": date(2021, 4, 9),
        "2021-04-09 or\nso": date(2021, 4, 9),
        "2021-04-09T": date(2021, 4, 9),
        "2021-04 ": date(2021, 4, 1),
        "2021": date(2021, 1, 1),
    }
    invalid = [
        None,
        "",
        "open",
        "01/04/2021",
        "2025-02-30",
        "2021-13",
        "21-04-09",
        "20210409",
    ]
    invalid += [
        "12021-04-09",
        "+2021-04-09",
        "2021-04-09x",
        "2021-04 09",
        "2021 or so",
        "2021-",
    ]
    actual = evaluate_expression(
        spark, "t string", zip([*valid, *invalid]), dates.parse_iso_date("t")
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_month_labels_handle_year_boundary(spark):
    days = [date(2023, 12, 31), date(2024, 1, 1), date(987, 5, 5), None]
    label = dates.month_label(dates.month_number("day"))
    assert evaluate_expression(spark, "day date", zip(days), label) == [
        "2023-12",
        "2024-01",
        "0987-05",
        None,
    ]


def test_hours_between_ignores_daylight_saving_time(spark):
    rows = [(datetime(2025, 3, 30, 2, 30), datetime(2025, 3, 30, 4))]
    hours = dates.hours_between("a", "b")
    assert evaluate_expression(
        spark, "a timestamp_ntz, b timestamp_ntz", rows, hours
    ) == [1.5]


def test_id_is_extracted_only_from_exact_canonical_names(spark):
    names = [
        "Customer_12",
        "Customer_-3",
        "Customer_012",
        "Customer_12 ",
        "customer_12",
        None,
    ]
    names += ["Customer_", "Customer_" + "9" * 30]
    actual = evaluate_expression(
        spark, "name string", zip(names), id_in_canonical_name()
    )
    assert actual == [12, -3] + [None] * 6


def test_row_hash_distinguishes_null_positions(spark):
    distinct_count = count_distinct(row_hash(["a", "b"]))
    assert evaluate_expression(
        spark, "a int, b int", [(1, None), (None, 1)], distinct_count
    ) == [2]
