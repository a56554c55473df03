"""Claim severity relativities by claim type, country and customer tier."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, exp, lit, log, when

from lossbook.functions.money import money_sum
from lossbook.models.balancing import fit_balanced_factors
from lossbook.operators.joins import lookup
from lossbook.plans.fact import reported_tier
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import materialize

DIMENSIONS = ("claim_type", "claim_country", "customer_tier")


def build_rating_cells(
    enriched_df: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Count and sum the positive claim amounts for each observed combination of levels."""
    return materialize(
        enriched_df.filter(col("claim_amount") > 0)
        .withColumn("customer_tier", reported_tier(rules))
        .groupBy(*DIMENSIONS)
        .agg(count("*").alias("claim_rows"), money_sum("claim_amount").alias("amount"))
    )


def fit_relativities(cells_df: DataFrame) -> DataFrame:
    """Fit a ``factor`` per ``dimension`` and ``level``, balanced to each level's total amount.

    Country and tier factors are normalised to a geometric mean of 1, so a claim type's factor can
    be read as a base amount.
    """
    factors_df = fit_balanced_factors(cells_df, DIMENSIONS, "claim_rows", "amount")
    base_dimension = DIMENSIONS[0]
    dimension = col("dimension")
    non_base_groups = factors_df.filter(dimension != base_dimension).groupBy(dimension)
    geometric_means = dict(non_base_groups.agg(exp(avg(log("factor")))).collect())
    scale = when(dimension == base_dimension, math.prod(geometric_means.values()))
    for name, mean in geometric_means.items():
        scale = scale.when(dimension == name, 1 / mean)
    return factors_df.withColumn("factor", col("factor") * scale)


def compute_fitted_averages(cells_df: DataFrame, factors_df: DataFrame) -> DataFrame:
    """Return each cell's actual average amount and fitted average (the product of its factors)."""
    actual = (col("amount") / col("claim_rows")).alias("actual_average")
    fitted_df = cells_df.select(
        *DIMENSIONS, "claim_rows", actual, lit(1.0).alias("fitted_average")
    )
    for name in DIMENSIONS:
        levels_df = factors_df.filter(col("dimension") == name).select(
            col("level").alias(name), "factor"
        )
        fitted_df = (
            lookup(fitted_df, levels_df, [name], null_safe=True, few_keys=True)
            .withColumn("fitted_average", col("fitted_average") * col("factor"))
            .drop("factor")
        )
    return fitted_df
