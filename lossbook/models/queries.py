"""Queries that train and apply each model on a directory of source tables.

Each predictive model holds out the most recent period, so its output also serves as a backtest.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossbook.models import relativities
from lossbook.models.anomalies import score_claims
from lossbook.models.claim_outcomes import (
    predict_approval_probabilities,
    predict_median_amounts,
)
from lossbook.models.forecast import forecast_monthly_claims
from lossbook.models.frequency import expected_claims
from lossbook.models.segments import segment_claimants
from lossbook.models.tiers import impute_tiers
from lossbook.plans.customers import conform_customers
from lossbook.plans.fact import claims_with_customers
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import materialize, create_scratch_folder
from lossbook.sources.tables import Tables

# Claims from this year onwards are scored but excluded from training.
HOLDOUT_YEAR = 2024
# Customers registered from this year onwards get a predicted tier but are excluded from training.
TIER_HOLDOUT_YEAR = 2022


def claim_approval_model(
    spark: SparkSession,
    data_dir: str,
    rules: BusinessRules = DEFAULT_RULES,
    year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Predict approval probability for claims from ``year`` on, training on earlier decisions."""
    return predict_approval_probabilities(
        *_load_claims_and_customers(spark, data_dir), date(year, 1, 1), rules
    )


def claim_severity_model(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Predict the median amount for claims from ``year`` on, training on earlier amounts."""
    return predict_median_amounts(
        *_load_claims_and_customers(spark, data_dir), date(year, 1, 1)
    )


def claim_frequency_model(
    spark: SparkSession,
    data_dir: str,
    rules: BusinessRules = DEFAULT_RULES,
    year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Return each customer's expected and actual claim count in ``year``."""
    tables = Tables(spark, data_dir)
    return expected_claims(
        tables.claims, conform_customers(tables.customers), year, rules
    )


def monthly_claims_forecast(
    spark: SparkSession,
    data_dir: str,
    rules: BusinessRules = DEFAULT_RULES,
    year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Return forecast and actual claim counts by claim type for each month of ``year``."""
    return forecast_monthly_claims(Tables(spark, data_dir).claims, year, rules)


def customer_tier_imputation(
    spark: SparkSession,
    data_dir: str,
    rules: BusinessRules = DEFAULT_RULES,
    year: int = TIER_HOLDOUT_YEAR,
) -> DataFrame:
    """Impute a tier for customers who have no valid tier or registered in ``year`` or later."""
    conformed_customers_df = conform_customers(Tables(spark, data_dir).customers)
    return impute_tiers(
        materialize(conformed_customers_df.drop("name")), date(year, 1, 1), rules
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group claimants into five segments by claim frequency, average amount and lifetime value."""
    tables = Tables(spark, data_dir)
    return segment_claimants(tables.claims, conform_customers(tables.customers))


def severity_relativities(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return actual and fitted mean amounts by type, country and tier, using saved rating factors."""
    tables = Tables(spark, data_dir)
    path = create_scratch_folder(spark, "factors")
    cells_df = relativities.build_rating_cells(
        claims_with_customers(tables.claims, tables.customers), rules
    )
    relativities.fit_relativities(cells_df).write.parquet(path, mode="overwrite")
    return relativities.compute_fitted_averages(cells_df, spark.read.parquet(path))


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every claim relative to its customer, product and country."""
    tables = Tables(spark, data_dir)
    return score_claims(
        tables.claims, conform_customers(tables.customers), tables.products
    )


def _load_claims_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load claims, and materialize conformed customers for reuse in training and scoring."""
    tables = Tables(spark, data_dir)
    return tables.claims, materialize(conform_customers(tables.customers))
