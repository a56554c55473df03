"""Imputation of missing or invalid customer tiers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    lit,
    log,
    rint,
)

from lossbook.models.linear import Predictors, fit_classes
from lossbook.rules import DEFAULT_RULES, BusinessRules, RulesError


def impute_tiers(
    conformed_df: DataFrame, cutoff: date, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Predict a tier from lifetime value and country for each customer outside the training set.

    The model is trained on customers with a valid tier who registered before ``cutoff``. Later
    customers are scored even if they have a tier, so that prediction accuracy can be measured.
    """
    if len(rules.customer_tiers) < 2:
        raise RulesError("imputing tiers needs at least two customer_tiers")
    lifetime_value = col("lifetime_value")
    features_df = conformed_df.withColumns(
        {
            "has_value": (lifetime_value > 0).cast("string"),
            "log_thousands": coalesce(
                rint(log(lifetime_value / 1000) * 10) / 10, lit(0.0)
            ),
        }
    )
    is_before_cutoff = col("registration_date") < lit(cutoff)
    is_training = (
        col("tier").isin(*rules.customer_tiers) & is_before_cutoff
    ).eqNullSafe(True)
    predictors = Predictors(
        factors=("has_value", "country"), numbers=("log_thousands",)
    )
    model = fit_classes(
        features_df.filter(is_training), "tier", rules.customer_tiers, predictors
    )
    best_index = array_position("scores", array_max("scores")).cast("int")
    prediction = element_at(lit(list(rules.customer_tiers)), best_index).alias(
        "predicted_tier"
    )
    return model.apply(features_df.filter(~is_training)).select(
        "customer_id", "tier", prediction
    )
