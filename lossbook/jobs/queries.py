"""End-to-end runs of the batch jobs: write to a scratch directory and report on the output."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lossbook.jobs import portfolio_export, star_schema
from lossbook.jobs.claim_marts import (
    published_totals,
    gate_failure_totals,
    run_claim_marts,
)
from lossbook.jobs.month_end import close_months
from lossbook.jobs.source_profiling import profile_sources
from lossbook.marts import portfolios
from lossbook.operators.reshape import union_reports
from lossbook.quality.gate import QualityGateError, QualityReport
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import create_scratch_folder
from lossbook.runtime.storage import join_path
from lossbook.sources.tables import Tables


def claim_marts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch job and return the control totals of the ten marts that it wrote."""
    output_root = create_scratch_folder(spark, "marts")
    try:
        run_claim_marts(spark, *Tables(spark, data_dir).extract_paths(), output_root)
    except QualityGateError:
        return gate_failure_totals(spark)
    return published_totals(spark, output_root)


def claims_month_end_close(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Close every month of the claim feed, and return the roll-forward of booked claim cost."""
    tables = Tables(spark, data_dir)
    return close_months(
        tables.claims,
        tables.claim_updates,
        create_scratch_folder(spark, "close"),
        rules,
    )


def claims_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a star schema and return totals per member, or no rows if the quality gate fails."""
    tables = Tables(spark, data_dir)
    root = create_scratch_folder(spark, "star")
    try:
        star_schema.publish_star(tables.claims, tables.customers, tables.products, root)
    except QualityGateError:
        return spark.createDataFrame([], star_schema.USAGE_COLUMNS).limit(0)
    return star_schema.member_usage(spark, root)


def claim_marts_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job with ``regrouped_rules.json`` and return the rule-dependent metrics."""
    output_root = create_scratch_folder(spark, "marts")
    source_paths = Tables(spark, data_dir).extract_paths()
    try:
        with resources.as_file(
            resources.files(__package__) / "regrouped_rules.json"
        ) as rules_path:
            quality = run_claim_marts(
                spark, *source_paths, output_root, str(rules_path)
            )
    except QualityGateError as error:
        return union_reports(
            "section", {"quality": _rule_violations(spark, error.quality)}
        )

    def read_mart(mart: str) -> DataFrame:
        return spark.read.parquet(join_path(output_root, mart))

    def count_claims_by(mart: str, key: str) -> DataFrame:
        grouped = read_mart(mart).groupBy(col(key).alias("item"))
        return grouped.agg(F.sum("claim_count").alias("value"))

    status_cols = ["approved_claims", "rejected_claims", "pending_claims"]
    sections = {
        "quality": _rule_violations(spark, quality),
        "kpi_summary": read_mart("kpi_summary").unpivot(
            [], status_cols, "item", "value"
        ),
        "health_life_portfolio": count_claims_by(
            "health_life_portfolio", "customer_tier"
        ),
        "property_casualty_portfolio": count_claims_by(
            "property_casualty_portfolio", "product_code"
        ),
    }
    return union_reports("section", sections)


def source_profiling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile: counts, date range, amounts, key coverage, duplicates, orphans."""
    return profile_sources(spark, *Tables(spark, data_dir).extract_paths())


def portfolio_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both portfolio marts as CSV files and return the rows read back from them."""
    return portfolios.union_marts(
        portfolio_export.read_export(spark, _export(spark, data_dir))
    )


def portfolio_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's KPIs from the CSV export, as a dashboard would."""
    marts = portfolio_export.read_dashboard_marts(spark, _export(spark, data_dir))
    return portfolios.summarise_portfolios(marts)


def _export(spark: SparkSession, data_dir: str) -> str:
    tables = Tables(spark, data_dir)
    export_dir = create_scratch_folder(spark, "export")
    marts = portfolios.build_portfolio_marts(
        tables.claims, tables.customers, tables.products
    )
    portfolio_export.export_portfolios(spark, marts, export_dir)
    return export_dir


def _rule_violations(spark: SparkSession, quality: QualityReport) -> DataFrame:
    counts = quality["claims"] | quality["customers"]
    checks = ["invalid_status", "invalid_claim_type", "invalid_tier"]
    df = spark.range(1).select(
        [lit(counts[name]).cast("bigint").alias(name) for name in checks]
    )
    return df.unpivot([], checks, "item", "value")
