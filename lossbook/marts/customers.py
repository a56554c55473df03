"""The customer and customer tier summary marts."""

from pyspark.sql import DataFrame

from lossbook.marts.definitions import MARTS
from lossbook.marts.tallies import aggregate_counters, add_counters
from lossbook.plans.fact import join_customers, claims_with_versions
from lossbook.rules import DEFAULT_RULES, BusinessRules


def aggregate_by_customer(
    counters: DataFrame, conformed_customers: DataFrame, *dimensions: str
) -> DataFrame:
    """Aggregate counters by customer and ``dimensions``, then join the customer attributes.

    Aggregating first avoids join skew: an account with a third of all claims reduces to a few rows.
    """
    customer_totals = aggregate_counters(counters, "customer_id", *dimensions)
    return join_customers(customer_totals, conformed_customers, grouped=True)


def customer_mart(
    claims: DataFrame, conformed_customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return claim totals and the latest claim date per customer and claim country."""
    counters = add_counters(claims_with_versions(claims, products))
    return MARTS["customer_summary"].build(
        aggregate_by_customer(counters, conformed_customers, "claim_country")
    )


def build_tier_mart(
    claims: DataFrame,
    conformed_customers: DataFrame,
    products: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Return claim totals, lifetime value and the exact distinct claimant count per tier."""
    counters = add_counters(claims_with_versions(claims, products), rules)
    return MARTS["customer_tier_summary"].build(
        aggregate_by_customer(counters, conformed_customers), rules
    )
