"""One-off runs of the streaming jobs. Each processes a full source table in a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import create_scratch_folder
from lossbook.sources.tables import Tables
from lossbook.streaming.claim_feed import DecisionLatencyStream, LatestClaimsStream
from lossbook.streaming.claims import EpisodeStream, FactStream, MonthlyMartStream
from lossbook.streaming.customers import ConformedCustomersStream
from lossbook.streaming.monitors import PortfolioMetricsStream, QualityMonitorStream


def stream_fact_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the claim fact table by appending claims as they arrive."""
    tables = Tables(spark, data_dir)
    job = FactStream(
        spark, create_scratch_folder(spark, "stream"), tables.customers, tables.products
    )
    return job.catch_up(tables.path("claims")).result()


def stream_monthly_summary(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Build the monthly mart incrementally, including claims that arrive arbitrarily late."""
    tables = Tables(spark, data_dir)
    job = MonthlyMartStream(
        spark, create_scratch_folder(spark, "stream"), tables.products, rules
    )
    return job.catch_up(tables.path("claims")).result()


def stream_claim_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's claims into episodes separated by gaps of more than 30 days."""
    job = EpisodeStream(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(Tables(spark, data_dir).path("claims")).result()


def stream_customers_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conformed customers table incrementally as raw records arrive."""
    job = ConformedCustomersStream(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(Tables(spark, data_dir).path("customers")).result()


def stream_claims_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state of each claim from a feed with late and duplicate messages."""
    job = LatestClaimsStream(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(Tables(spark, data_dir).path("claim_updates")).result()


def stream_decision_latency(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each pending claim in the feed with its first decision and the latency in hours."""
    job = DecisionLatencyStream(spark, create_scratch_folder(spark, "stream"), rules)
    return job.catch_up(Tables(spark, data_dir).path("claim_updates")).result()


def stream_portfolio_kpis(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute running KPIs per portfolio and country from the latest state of each claim."""
    tables = Tables(spark, data_dir)
    job = PortfolioMetricsStream(
        spark, create_scratch_folder(spark, "stream"), tables.products, rules
    )
    return job.catch_up(tables.path("claim_updates")).result()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Count duplicate deliveries, failed checks and unknown customers in the feed per day."""
    tables = Tables(spark, data_dir)
    job = QualityMonitorStream(
        spark, create_scratch_folder(spark, "stream"), tables.customers, rules
    )
    return job.catch_up(tables.path("claim_updates")).result()
