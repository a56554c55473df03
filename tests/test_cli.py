"""End-to-end tests that chain CLI commands as an operator would."""

import json

import pytest

from lossbook.cli import main
from lossbook.incremental.claims import claims_table
from lossbook.incremental.customer_mart import customer_mart_table
from lossbook.incremental.customers import customers_table
from lossbook.runtime.session import TUNING_DEFAULTS
from lossbook.sources.keyed_table import KeyedTable
from tests.deliveries import claim, customer, message, product, write_source_tables


@pytest.fixture(autouse=True)
def restore_settings(configure):
    configure(TUNING_DEFAULTS)


@pytest.fixture
def data(tmp_path):
    return write_source_tables(
        tmp_path / "delivery",
        claims=[claim(1), claim(2, status="PENDING"), claim(3, claim_type="LIFE")],
        customers=[customer(1)],
        products=[product("AUTO"), product("LIFE")],
        product_drafts=[product("AUTO"), product("AUTO", version=2)],
        claim_updates=[message(1, "2025-01-01", claim(4, customer_id=2))],
        customer_updates=[message(1, "2025-01-01", customer(2))],
    )


def build_source_args(data_dir, products="products"):
    tables = {"claims": "claims", "customers": "customers", "products": products}
    return [
        f"--{option}={data_dir}/{table}.parquet" for option, table in tables.items()
    ]


def test_marts_are_published_exported_and_summarised(data, tmp_path, capsys):
    marts_dir = tmp_path / "marts"
    export_dir = tmp_path / "export"
    assert main(["marts", *build_source_args(data), f"--output={marts_dir}"]) == 0
    assert json.loads(capsys.readouterr().out)["fact"]["gate_passed"]
    assert main(["export", f"--marts={marts_dir}", f"--output={export_dir}"]) == 0

    # Simulate a spreadsheet saving the file with a trailing blank line and empty row.
    with (export_dir / "health_life_portfolio.csv").open("a") as file:
        file.write("\n,,,,,,,,,,\n")
    assert main(["dashboard", f"--export={export_dir}"]) == 0
    panels = json.loads(capsys.readouterr().out)
    headline = [(row["mart_rows"], row["approval_rate"]) for row in panels["headline"]]
    assert headline == [(1, 100.0), (1, 50.0)]
    assert [row["category"] for row in panels["by_category"]] == ["GOLD", "LOW"]


def test_command_fails_on_quality_gate_error(data, tmp_path, caplog):
    assert (
        main(
            [
                "marts",
                *build_source_args(data, "product_drafts"),
                f"--output={tmp_path}/marts",
            ]
        )
        == 1
    )
    assert "ROW_COUNT_MISMATCH: 3 claims became 5 fact rows" in caplog.text
    assert not (tmp_path / "marts").exists()


def test_command_fails_on_missing_source_or_existing_output(data, tmp_path, caplog):
    assert main(["profile", *build_source_args(data, "absent")]) == 1
    assert "PATH_NOT_FOUND" in caplog.text
    assert (
        main(["query", "products_prepared", f"--data={data}", f"--output={tmp_path}"])
        == 1
    )
    assert "PATH_ALREADY_EXISTS" in caplog.text


def test_profile_reports_schemas_and_metrics(data, capsys, caplog):
    assert main(["profile", *build_source_args(data)]) == 0
    assert json.loads(capsys.readouterr().out)["total_amount"] == 300.0
    assert caplog.text.count("schema of") == 3


@pytest.mark.parametrize(
    ("command", "keyed", "counts"),
    [
        ("merge-claims", claims_table, (3, 4)),
        ("merge-customers", customers_table, (1, 2)),
        ("refresh-customer-mart", customer_mart_table, (1, 2)),
        ("refresh-fact", None, (3, 4)),
    ],
)
def test_incremental_tables_are_initialised_then_updated(
    spark, data, tmp_path, command, keyed, counts
):
    table_path = str(tmp_path / "table")
    for flags, expected_count in zip((["--init"], []), counts):
        assert main([command, f"--data={data}", f"--table={table_path}", *flags]) == 0
        stored_df = (
            keyed(spark, table_path).read() if keyed else spark.read.parquet(table_path)
        )
        assert stored_df.count() == expected_count


def test_merged_customers_propagate_to_fact_table(spark, data, tmp_path):
    merged_dir = tmp_path / "customers"
    fact_dir = tmp_path / "fact"
    assert (
        main(["refresh-fact", f"--data={data}", f"--table={fact_dir}", "--init"]) == 0
    )
    for flags in (["--init"], []):
        assert (
            main(["merge-customers", f"--data={data}", f"--table={merged_dir}", *flags])
            == 0
        )
    assert (
        main(
            ["refresh-fact-customers", f"--merged={merged_dir}", f"--table={fact_dir}"]
        )
        == 0
    )
    matched_df = spark.read.parquet(str(fact_dir)).join(
        customers_table(spark, merged_dir).read(), "customer_id"
    )
    assert {row.customer_match_status for row in matched_df.collect()} == {"MATCHED"}


@pytest.mark.parametrize(
    ("command", "tables"),
    [
        ("close", {"ledger", "roll_forward"}),
        ("star", {"fact", "customer", "product", "calendar"}),
    ],
)
def test_close_and_star_write_expected_tables(spark, data, tmp_path, command, tables):
    assert main([command, f"--data={data}", f"--output={tmp_path}/out"]) == 0
    assert {marker.parent.name for marker in tmp_path.glob("out/*/_SUCCESS")} == tables


def test_quarantine_writes_accepted_and_quarantined_outputs(data, tmp_path):
    assert main(["quarantine", f"--data={data}", f"--output={tmp_path}/messages"]) == 0
    output_dirs = {
        marker.parent.name for marker in tmp_path.glob("messages/*/_SUCCESS")
    }
    assert output_dirs == {"accepted", "quarantined"}


def test_stream_requires_dimensions_and_processes_backlog(
    spark, data, tmp_path, caplog
):
    path_args = [f"--source={data}/claims.parquet", f"--output={tmp_path}/s"]
    command = ["stream", "monthly-summary", *path_args]
    assert main(command) == 1 and "needs --data for its products" in caplog.text
    assert main([*command, f"--data={data}"]) == 0
    mart_df = KeyedTable(spark, f"{tmp_path}/s/monthly_summary", ["claim_month"]).read()
    assert mart_df.first().claim_count == 3


def test_queries_are_listed_shown_and_written(spark, data, tmp_path, capsys, caplog):
    assert main(["list"]) == 0 and "kpi_summary: One row" in capsys.readouterr().out
    assert main(["query", "kpi_summary", f"--data={data}"]) == 0
    assert "66.67" in capsys.readouterr().out
    assert main(["query", "kpi_summary", f"--data={data}", "--year=2023"]) == 1
    assert "does not take --year" in caplog.text

    command = ["query", "monthly_claims_forecast", f"--data={data}", "--year=2025"]
    assert main([*command, f"--output={tmp_path}/forecast"]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/forecast")
        .first()
        .claim_month.startswith("2025")
    )
