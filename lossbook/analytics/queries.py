"""Analytics queries that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.analytics import (
    claimants,
    estimates,
    handling,
    reserving,
    review,
    severity,
    trends,
)
from lossbook.analytics.cost_bridge import cost_bridge
from lossbook.analytics.simulation import simulate_years
from lossbook.plans.feeds import upsert_claims, get_latest_claim_messages
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import create_scratch_folder
from lossbook.sources.tables import Tables


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free monthly series per type, with year-over-year change and 12-month totals."""
    return trends.monthly_series(Tables(spark, data_dir).claims)


def loss_ratio_by_product_month(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute approved amount over estimated premium per product, by month and year to date."""
    tables = Tables(spark, data_dir)
    return trends.loss_ratios(tables.claims, tables.products, rules)


def portfolio_cost_bridge(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Split each portfolio's year-over-year change in claim cost into volume, mix and severity."""
    tables = Tables(spark, data_dir)
    return cost_bridge(tables.claims, tables.customers, tables.products, rules)


def annual_loss_simulation(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Simulate 1,000 years of approved losses per claim type, ranked by descending total loss."""
    return simulate_years(Tables(spark, data_dir).claims, rules)


def claim_surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a claim type reaches four times its recent daily mean, e.g. after a storm."""
    return trends.surge_days(Tables(spark, data_dir).claims)


def pending_backlog_daily(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the count and amount of pending claims at the end of each day of the claim feed."""
    tables = Tables(spark, data_dir)
    return trends.pending_backlog(tables.claims, tables.claim_updates, rules)


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of each status transition in the claim feed."""
    return handling.status_transitions(Tables(spark, data_dir).claim_updates)


def decision_time_curve(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the share of pending claims still undecided, by type and days since opening."""
    return handling.undecided_share_by_day(Tables(spark, data_dir).claim_updates, rules)


def top_customers_by_country(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ten customers with the highest approved amounts in each country."""
    tables = Tables(spark, data_dir)
    return claimants.top_claimants(tables.claims, tables.customers, rules=rules)


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all claimants by claimed amount, with the cumulative share of the total."""
    return claimants.concentration(Tables(spark, data_dir).claims)


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim frequency by customer registration year and years since registration."""
    tables = Tables(spark, data_dir)
    return claimants.cohort_frequency(tables.claims, tables.customers)


def customer_claim_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 90-day claim count and amount for each customer and claim day."""
    return claimants.claim_velocity(Tables(spark, data_dir).claims)


def claims_by_tier_at_claim_date(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate current claims by the customer's tier as of the loss date and current tier."""
    tables = Tables(spark, data_dir)
    claims = upsert_claims(
        tables.claims, get_latest_claim_messages(tables.claim_updates)
    )
    return claimants.tier_migration(
        claims, tables.customers, tables.customer_updates, rules
    )


def claim_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact claim amount percentiles and the tail mean per product and risk category."""
    tables = Tables(spark, data_dir)
    return severity.amount_percentiles(tables.claims, tables.products)


def claim_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose amount is a high outlier for their type and country."""
    return severity.amount_outliers(Tables(spark, data_dir).claims)


def large_loss_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-claim cap that retains 95% of losses for each claim type and year."""
    return severity.loss_caps(Tables(spark, data_dir).claims)


def suspected_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that match an earlier claim's customer, type and amount within seven days."""
    return review.resubmitted_claims(Tables(spark, data_dir).claims)


def claim_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted 2% sample of claims, stratified by type and status."""
    return review.audit_sample(Tables(spark, data_dir).claims)


def claim_reporting_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new claims by month of loss and reporting lag in months."""
    tables = Tables(spark, data_dir)
    return reserving.reporting_triangle(tables.claims, tables.claim_updates)


def unreported_claims_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incurred but not reported (IBNR) claims with the chain-ladder method."""
    return reserving.chain_ladder(claim_reporting_triangle(spark, data_dir))


def approx_unique_customers(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct claimants per customer tier and country of loss."""
    tables = Tables(spark, data_dir)
    return estimates.claimants_by_tier_and_country(
        tables.claims, tables.customers, rules
    )


def approx_rolling_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and rolling 12-month distinct claimants from stored monthly sketches."""
    path = create_scratch_folder(spark, "sketches")
    sketches = estimates.monthly_claimant_sketches(Tables(spark, data_dir).claims)
    sketches.write.parquet(path, mode="overwrite")
    return estimates.rolling_claimants(spark.read.parquet(path))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate claim amount percentiles per claim type and country."""
    return estimates.amount_quantiles(Tables(spark, data_dir).claims)


def approx_heavy_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with at least 0.1% of all claims that have a customer id."""
    return estimates.heavy_claimants(Tables(spark, data_dir).claims)
