"""Grain and measure definitions for the ten published marts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lossbook.functions.dates import month_label
from lossbook.functions.ratios import percentage
from lossbook.marts.tallies import measures, add_counters
from lossbook.plans.fact import reported_tier
from lossbook.rules import DEFAULT_RULES, HEALTH_LIFE, PROPERTY_CASUALTY, BusinessRules


@dataclass(frozen=True)
class MartDefinition:
    """A mart with one row of ``measures`` per observed combination of ``keys``, including nulls.

    ``portfolio`` filters the mart to that portfolio's products. ``share`` names an appended column
    that holds each row's percentage of all claims.
    """

    keys: tuple[str, ...]
    measures: tuple[str, ...]
    portfolio: str | None = None
    share: str | None = None

    def build(
        self, counters: DataFrame, rules: BusinessRules = DEFAULT_RULES
    ) -> DataFrame:
        """Build the mart from ``counters``, which must still include the grouping columns."""
        if self.portfolio:
            counters = counters.filter(in_portfolio(self.portfolio, rules))
        if "customer_tier" in self.keys:
            counters = counters.withColumn("customer_tier", reported_tier(rules))
        if "claim_month" in self.keys:
            counters = counters.withColumn("claim_month", col("month"))
        mart = counters.groupBy(*self.keys).agg(*measures(*self.measures))
        if "claim_month" in self.keys:
            mart = mart.withColumn("claim_month", month_label("claim_month"))
        if self.share:
            total_claims = counters.agg(*measures("total_claims")).scalar()
            mart = mart.withColumn(self.share, percentage("claim_count", total_claims))
        return mart


_AMOUNT_MEASURES = ("total_claim_amount", "average_claim_amount")
_VOLUME_MEASURES = ("claim_count", *_AMOUNT_MEASURES)
_APPROVAL_MEASURES = (*_VOLUME_MEASURES, "approved_claims", "approval_rate")
_DECISION_MEASURES = ("approved_claims", "rejected_claims")
_RATE_MEASURES = ("approval_rate", "rejection_rate", "pending_rate")
_PRICING_MEASURES = ("avg_premium", "commission_rate")
_ESTIMATE_MEASURES = ("estimated_premium", "estimated_commission")
_PRODUCT_MEASURES = (
    *_VOLUME_MEASURES,
    *_DECISION_MEASURES,
    *_PRICING_MEASURES,
    "approval_rate",
    *_ESTIMATE_MEASURES,
)

# Downstream consumers depend on these published names and column orders.
MARTS = {
    "kpi_summary": MartDefinition(
        (),
        (
            "total_claims",
            *_AMOUNT_MEASURES,
            *_DECISION_MEASURES,
            "pending_claims",
            *_RATE_MEASURES,
        ),
    ),
    "product_summary": MartDefinition(
        ("product_code", "product_name", "product_version", "risk_category"),
        _PRODUCT_MEASURES,
    ),
    "risk_summary": MartDefinition(("risk_category",), _APPROVAL_MEASURES),
    "customer_tier_summary": MartDefinition(
        ("customer_tier",),
        (
            *_VOLUME_MEASURES,
            "average_customer_lifetime_value",
            "unique_customers",
            "claims_per_customer",
        ),
    ),
    "country_summary": MartDefinition(
        ("claim_country",), (*_VOLUME_MEASURES, *_DECISION_MEASURES, "approval_rate")
    ),
    "status_summary": MartDefinition(
        ("status",), _VOLUME_MEASURES, share="claim_percentage"
    ),
    "monthly_summary": MartDefinition(("claim_month",), _APPROVAL_MEASURES),
    "customer_summary": MartDefinition(
        ("customer_id", "customer_name", "tier", "claim_country"),
        (*_VOLUME_MEASURES, "latest_claim_date", "lifetime_value"),
    ),
    "health_life_portfolio": MartDefinition(
        ("customer_tier", "claim_country", "product_code", "product_name"),
        (*_VOLUME_MEASURES, *_DECISION_MEASURES, "pending_claims", "approval_rate"),
        portfolio=HEALTH_LIFE,
    ),
    "property_casualty_portfolio": MartDefinition(
        (
            "claim_country",
            "risk_category",
            "product_code",
            "product_name",
            "product_version",
        ),
        _PRODUCT_MEASURES,
        portfolio=PROPERTY_CASUALTY,
    ),
}

PORTFOLIO_MARTS = {mart.portfolio: mart for mart in MARTS.values() if mart.portfolio}


def in_portfolio(portfolio: str, rules: BusinessRules = DEFAULT_RULES) -> Column:
    """Return a predicate for the portfolio's fact rows. Claims with no product version never match."""
    return col("product_code").isin(*rules.portfolios[portfolio])


def build_marts_from_fact(
    fact: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Return all ten marts by name, as lazy DataFrames over a stored or cached fact table."""
    counters = add_counters(fact, rules)
    return {name: mart.build(counters, rules) for name, mart in MARTS.items()}
