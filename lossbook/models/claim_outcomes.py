"""Predict the approval probability and amount of new claims.

Both models train on claims before ``cutoff`` and score all claims on or after it, so a scored
claim's outcome never leaks into training.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    lit,
    log,
    rint,
    when,
    year,
)

from lossbook.functions.ratios import clamp
from lossbook.models.linear import Predictors, fit_classes, fit_mean
from lossbook.plans.fact import join_customers, prepare_claims
from lossbook.rules import DEFAULT_RULES, BusinessRules

# Natural-log bounds that clamp predicted amounts between one cent and about a trillion.
_LOG_AMOUNT_RANGE = (-4.6, 27.6)
# Inflation is assumed constant within this many years of the cutoff, and zero outside that range.
_TREND_YEARS = 10


def predict_approval_probabilities(
    claims_df: DataFrame,
    conformed_customers_df: DataFrame,
    cutoff: date,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict approval probability with a logistic regression on approved and rejected claims.

    Large claims are approved less often. The year is included as a predictor because inflation
    alone would otherwise lower the predicted probability for later claims.
    """
    amount = col("claim_amount")
    tenure = datediff("claim_date", "registration_date")
    features = {
        "abroad": (col("claim_country") != col("customer_country")).cast("string"),
        "tenure": when(tenure < 0, "not yet registered")
        .when(tenure < 180, "first half year")
        .when(tenure < 365, "second half year")
        .when(tenure >= 365, "established"),
        "has_amount": (amount > 0).cast("string"),
        "log_thousands": coalesce(rint(log(amount / 1000) * 4) / 4, lit(0.0)),
    }
    predictors = Predictors(
        factors=(
            "claim_type",
            "claim_country",
            "tier",
            "abroad",
            "tenure",
            "has_amount",
        ),
        numbers=("log_thousands", "years"),
    )
    decisions = (rules.rejected, rules.approved)
    train_df, holdout_df = _split(
        claims_df, conformed_customers_df, cutoff, col("status").isin(*decisions)
    )
    model = fit_classes(train_df.withColumns(features), "status", decisions, predictors)
    probability = 1 / (1 + exp(col("scores")[0] - col("scores")[1]))
    scored_df = model.apply(holdout_df.withColumns(features))
    return scored_df.select(
        "claim_id", "status", probability.alias("approval_probability")
    )


def predict_median_amounts(
    claims_df: DataFrame, conformed_customers_df: DataFrame, cutoff: date
) -> DataFrame:
    """Predict claim amounts by regressing log amount on type, country, tier and inflation trend.

    Amounts are long-tailed, so this estimates the median rather than the expected cost.
    """
    predictors = Predictors(
        factors=("claim_type", "claim_country", "tier"), numbers=("years",)
    )
    train_df, holdout_df = _split(
        claims_df, conformed_customers_df, cutoff, col("claim_amount") > 0
    )
    model = fit_mean(train_df, log("claim_amount"), predictors)
    predicted = exp(clamp(col("scores")[0], *_LOG_AMOUNT_RANGE)).alias(
        "predicted_amount"
    )
    return model.apply(holdout_df).select(
        "claim_id", "claim_type", "claim_amount", predicted
    )


def _split(
    claims_df: DataFrame,
    conformed_customers_df: DataFrame,
    cutoff: date,
    train_filter: Column,
) -> list[DataFrame]:
    """Split claims at ``cutoff`` into training and holdout sets, adding customers and ``years``.

    ``train_filter`` applies only to the training set.
    """
    prepared_df = prepare_claims(claims_df)
    is_before_cutoff = col("claim_date") < lit(cutoff)
    years = clamp(year("claim_date") - cutoff.year, -_TREND_YEARS, _TREND_YEARS)
    return [
        join_customers(
            prepared_df.filter(condition), conformed_customers_df
        ).withColumn("years", years)
        for condition in (is_before_cutoff & train_filter, ~is_before_cutoff)
    ]
