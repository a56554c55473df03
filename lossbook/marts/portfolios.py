"""The two portfolio marts and their dashboard roll-ups.

Roll-ups take a mapping from portfolio name to mart, which may be freshly computed or read back from
an export. Ratios are always recomputed from sums, never from the mart's own averages and rates.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from lossbook.functions.money import money_sum_or_zero
from lossbook.functions.ratios import percentage, ratio, sum_or_zero
from lossbook.marts.definitions import PORTFOLIO_MARTS
from lossbook.marts.tallies import add_counters
from lossbook.operators.reshape import union_reports
from lossbook.plans.fact import build_fact, claims_with_versions
from lossbook.rules import DEFAULT_RULES, HEALTH_LIFE, PROPERTY_CASUALTY, BusinessRules

# The column by which each portfolio is segmented.
CATEGORY_COLUMNS = {HEALTH_LIFE: "customer_tier", PROPERTY_CASUALTY: "risk_category"}
# The grouping keys of both marts, preserving each mart's key order.
_ALL_KEYS = ("customer_tier", *PORTFOLIO_MARTS[PROPERTY_CASUALTY].keys)


def build_health_life_mart(
    claims: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the health and life mart, filtering to its claims before the customer join."""
    portfolio_claims = claims.filter(
        col("claim_type").isin(*rules.portfolios[HEALTH_LIFE])
    )
    fact = build_fact(portfolio_claims, customers, products)
    return PORTFOLIO_MARTS[HEALTH_LIFE].build(add_counters(fact, rules), rules)


def build_property_casualty_mart(
    claims: DataFrame, products: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Build the property and casualty mart, which needs no customer join."""
    counters = add_counters(claims_with_versions(claims, products), rules)
    return PORTFOLIO_MARTS[PROPERTY_CASUALTY].build(counters, rules)


def build_portfolio_marts(
    claims: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Build both marts, keyed by portfolio name."""
    return {
        HEALTH_LIFE: build_health_life_mart(claims, customers, products, rules),
        PROPERTY_CASUALTY: build_property_casualty_mart(claims, products, rules),
    }


def fill_missing_tiers(
    health_life_mart: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add an empty row for each configured tier missing from a country and product combination."""
    definition = PORTFOLIO_MARTS[HEALTH_LIFE]
    tiers = lit([*rules.customer_tiers, rules.unknown_customer_tier])
    # Explode each row across all tiers; its measures count only towards its original tier.
    exploded = health_life_mart.withColumnRenamed(
        "customer_tier", "own_tier"
    ).withColumn("customer_tier", explode(array_union(array("own_tier"), tiers)))

    def aggregate_measure(name: str) -> Column:
        tier_value = F.max(when(col("customer_tier") == col("own_tier"), col(name)))
        return (
            tier_value if name.endswith("_amount") else coalesce(tier_value, lit(0))
        ).alias(name)

    return exploded.groupBy(*definition.keys).agg(
        *map(aggregate_measure, definition.measures)
    )


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union both marts into a common schema, filling missing columns with null."""
    return union_reports("portfolio", marts).select(
        "portfolio",
        *_ALL_KEYS,
        "claim_count",
        "total_claim_amount",
        "average_claim_amount",
        "approved_claims",
        "rejected_claims",
        "pending_claims",
        "avg_premium",
        "commission_rate",
        "approval_rate",
        "estimated_premium",
        "estimated_commission",
    )


def summarise_portfolios(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of totals per portfolio. The average includes claims with a null amount."""
    claim_count = sum_or_zero("claim_count")
    approved_count = sum_or_zero("approved_claims")
    total_amount = money_sum_or_zero("total_claim_amount")
    aggregations = [
        count("*").alias("mart_rows"),
        claim_count.alias("total_claims"),
        total_amount.alias("total_claim_amount"),
        ratio(total_amount, claim_count).alias("average_claim"),
        approved_count.alias("total_approved"),
        (ratio(approved_count, claim_count) * 100).alias("approval_rate"),
    ]
    return union_reports("portfolio", marts, lambda mart: mart.agg(*aggregations))


def by_country(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return claim count and amount per portfolio and country, ranked by descending count."""
    return (
        union_reports("portfolio", marts)
        .groupBy("portfolio", col("claim_country").alias("country"))
        .agg(
            sum_or_zero("claim_count").alias("claims"),
            money_sum_or_zero("total_claim_amount").alias("claim_amount"),
        )
        .withColumn("position", _rank_by_claim_count("country"))
    )


def by_category(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return claim count and approval rate per portfolio and tier or risk category.

    Categories are ranked by descending claim count within each portfolio.
    """
    categorised_marts = {
        portfolio: mart.withColumnRenamed(CATEGORY_COLUMNS[portfolio], "category")
        for portfolio, mart in marts.items()
    }
    return (
        union_reports("portfolio", categorised_marts)
        .groupBy("portfolio", "category")
        .agg(
            sum_or_zero("claim_count").alias("claims"),
            sum_or_zero("approved_claims").alias("approved"),
        )
        .withColumn("approval_rate", percentage("approved", "claims"))
        .withColumn("position", _rank_by_claim_count("category"))
    )


def preview(marts: Mapping[str, DataFrame], num_rows: int = 20) -> DataFrame:
    """Return the first ``num_rows`` rows of each mart, ordered by its grouping keys."""
    limited_marts = {
        portfolio: mart.orderBy(*PORTFOLIO_MARTS[portfolio].keys).limit(num_rows)
        for portfolio, mart in marts.items()
    }
    position = row_number().over(Window.partitionBy("portfolio").orderBy(*_ALL_KEYS))
    combined = union_marts(limited_marts)
    return combined.select(
        "portfolio", position.cast("bigint").alias("position"), *combined.columns[1:]
    )


def _rank_by_claim_count(tiebreak_col: str) -> Column:
    window = Window.partitionBy("portfolio").orderBy(
        desc("claims"), asc_nulls_last(tiebreak_col)
    )
    return row_number().over(window).cast("bigint")
