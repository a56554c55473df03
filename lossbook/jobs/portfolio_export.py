"""Export the two portfolio marts to CSV and read them back as a dashboard would."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lossbook.marts.definitions import PORTFOLIO_MARTS
from lossbook.runtime.session import run_concurrently
from lossbook.runtime.storage import join_path
from lossbook.sources.csv import read_csv_file, write_csv_file

# Data types of the non-string columns in the export.
_NUMERIC_COLUMNS = {
    "product_version": "bigint",
    "claim_count": "bigint",
    "total_claim_amount": "double",
    "average_claim_amount": "double",
    "approved_claims": "bigint",
    "rejected_claims": "bigint",
    "pending_claims": "bigint",
    "avg_premium": "bigint",
    "commission_rate": "bigint",
    "approval_rate": "double",
    "estimated_premium": "bigint",
    "estimated_commission": "double",
}


def export_path(export_dir: str, portfolio: str) -> str:
    """Return the path of a portfolio's CSV file."""
    return join_path(export_dir, f"{portfolio}_portfolio.csv")


def export_portfolios(
    spark: SparkSession, marts: Mapping[str, DataFrame], export_dir: str
) -> None:
    """Write each portfolio's mart as one CSV file, overwriting the previous export."""
    write_tasks = {
        portfolio: partial(write_csv_file, mart, export_path(export_dir, portfolio))
        for portfolio, mart in marts.items()
    }
    run_concurrently(spark, write_tasks)


def read_published_portfolios(
    spark: SparkSession, marts_root: str
) -> dict[str, DataFrame]:
    """Read the portfolio marts published by the batch job, keyed by portfolio."""
    return {
        portfolio: spark.read.parquet(join_path(marts_root, f"{portfolio}_portfolio"))
        for portfolio in PORTFOLIO_MARTS
    }


def read_export(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Read all rows of the exported CSV files with explicit schemas, keyed by portfolio."""
    return {
        portfolio: read_csv_file(
            spark, export_path(export_dir, portfolio), _schema(portfolio)
        )
        for portfolio in PORTFOLIO_MARTS
    }


def read_dashboard_marts(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Read the exported marts, dropping rows with no product code (e.g. blank spreadsheet rows)."""
    marts = read_export(spark, export_dir)
    return {
        portfolio: mart.filter(col("product_code") != "")
        for portfolio, mart in marts.items()
    }


def _schema(portfolio: str) -> str:
    mart = PORTFOLIO_MARTS[portfolio]
    columns = (*mart.keys, *mart.measures)
    return ", ".join(
        f"{name} {_NUMERIC_COLUMNS.get(name, 'string')}" for name in columns
    )
