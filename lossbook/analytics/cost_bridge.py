"""Decomposition of the year-over-year change in each portfolio's claim cost."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when, year

from lossbook.functions.money import money_sum
from lossbook.functions.ratios import sum_or_zero
from lossbook.marts.definitions import in_portfolio
from lossbook.plans.fact import build_fact, reported_tier
from lossbook.rules import DEFAULT_RULES, BusinessRules

_CELL = ("portfolio", "product_code", "claim_country", "customer_tier")


def cost_bridge(
    claims: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Split each year's change in cost into volume, business mix and severity effects.

    Volume is the change in claim count times the prior-year portfolio mean. Mix is the effect of
    valuing this year's claims at the prior-year mean for their product, country and tier instead,
    where one exists. Severity is the residual.
    """
    in_scope = (
        col("claim_type").isin(*rules.claim_types) & col("claim_amount").isNotNull()
    )
    fact = build_fact(
        claims.filter(in_scope & col("claim_date").isNotNull()), customers, products
    )
    portfolios = array(
        *(when(in_portfolio(name, rules), name) for name in rules.portfolios)
    )
    row_count = col("claim_rows")
    amount = col("total_claim_amount")
    cell_totals = (
        fact.withColumn("portfolio", explode(portfolios))
        .filter(col("portfolio").isNotNull())
        .withColumns(
            {"customer_tier": reported_tier(rules), "claim_year": year("claim_date")}
        )
        .groupBy(*_CELL, "claim_year")
        .agg(
            count("*").alias("claim_rows"),
            money_sum("claim_amount").alias("total_claim_amount"),
        )
        .withColumn("base", _prior_year_value(amount / row_count, *_CELL))
    )
    yearly_totals = cell_totals.groupBy("portfolio", "claim_year").agg(
        F.sum(row_count).alias("claim_rows"),
        money_sum(amount).alias("total_claim_amount"),
        sum_or_zero(when(col("base").isNotNull(), row_count)).alias("based_rows"),
        sum_or_zero(row_count * col("base")).alias("based_amount"),
    )
    prior_columns = {"prior_rows": row_count, "prior_amount": amount}
    prior_mean = col("prior_amount") / col("prior_rows")
    mix_effect = col("based_amount") - col("based_rows") * prior_mean
    return (
        yearly_totals.withColumns(
            {
                name: _prior_year_value(value, "portfolio")
                for name, value in prior_columns.items()
            }
        )
        .filter(col("prior_rows").isNotNull())
        .select(
            "portfolio",
            "claim_year",
            "prior_rows",
            row_count,
            "prior_amount",
            amount,
            ((row_count - col("prior_rows")) * prior_mean).alias("volume_effect"),
            mix_effect.alias("mix_effect"),
            (amount - row_count * prior_mean - mix_effect).alias("severity_effect"),
        )
    )


def _prior_year_value(value: Column, *keys: str) -> Column:
    return F.max(value).over(
        Window.partitionBy(*keys).orderBy("claim_year").rangeBetween(-1, -1)
    )
