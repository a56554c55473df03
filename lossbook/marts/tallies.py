"""Additive counters on fact rows, and the measures derived from them.

Every published measure is a function of sums of these counters. A single mart definition therefore
gives the same result on individual or pre-aggregated claims, in batch or streaming mode.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, try_divide, when

from lossbook.functions.dates import month_number
from lossbook.functions.money import from_cents, to_cents
from lossbook.functions.ratios import percentage, ratio, sum_or_zero
from lossbook.rules import DEFAULT_RULES, BusinessRules

COUNTERS = (
    "n_rows",
    "n_claims",
    "n_amounts",
    "cents",
    "n_approved",
    "n_rejected",
    "n_pending",
)


def add_counters(fact_df: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Add the counter columns and a numeric claim ``month`` to the fact table."""

    def indicator(condition: Column) -> Column:
        return condition.cast("bigint")

    status = col("status")
    return fact_df.withColumns(
        {
            "month": month_number("claim_date"),
            "n_rows": indicator(lit(True)),
            "n_claims": indicator(col("claim_id").isNotNull()),
            "n_amounts": indicator(col("claim_amount").isNotNull()),
            "cents": to_cents("claim_amount"),
            "n_approved": indicator(status.eqNullSafe(rules.approved)),
            "n_rejected": indicator(status.eqNullSafe(rules.rejected)),
            "n_pending": indicator(status.eqNullSafe(rules.pending)),
        }
    )


def aggregate_counters(counters_df: DataFrame, *dimensions: str) -> DataFrame:
    """Sum the counters by ``dimensions``, keeping the latest ``claim_date`` of each group."""
    sum_exprs = [F.sum(counter).alias(counter) for counter in COUNTERS]
    return counters_df.groupBy(*dimensions).agg(
        *sum_exprs, F.max("claim_date").alias("claim_date")
    )


def measures(*names: str) -> list[Column]:
    """Return aggregate expressions that compute the named measures from the counters."""
    return [_MEASURES[name]().alias(name) for name in names]


def _claims() -> Column:
    """Count claims with a non-null ID. Decision counts include null IDs, so rates can exceed 100%."""
    return sum_or_zero("n_claims")


def _amount() -> Column:
    return from_cents(F.sum("cents"))


def _estimated_premium() -> Column:
    """Estimate premium as one average premium per claim, since the sources have no policy data."""
    return _claims() * F.min("avg_premium")


def _average_lifetime_value() -> Column:
    """Average lifetime value over fact rows, which weights each customer by claim count."""
    total = from_cents(F.sum(to_cents("lifetime_value") * col("n_rows")))
    return try_divide(
        total, F.sum(when(col("lifetime_value").isNotNull(), col("n_rows")))
    )


_MEASURES: dict[str, Callable[[], Column]] = {
    "claim_count": _claims,
    "total_claims": _claims,
    "total_claim_amount": _amount,
    "average_claim_amount": lambda: try_divide(_amount(), F.sum("n_amounts")),
    "approved_claims": lambda: sum_or_zero("n_approved"),
    "rejected_claims": lambda: sum_or_zero("n_rejected"),
    "pending_claims": lambda: sum_or_zero("n_pending"),
    "approval_rate": lambda: percentage(F.sum("n_approved"), _claims()),
    "rejection_rate": lambda: percentage(F.sum("n_rejected"), _claims()),
    "pending_rate": lambda: percentage(F.sum("n_pending"), _claims()),
    "avg_premium": lambda: F.min("avg_premium"),
    "commission_rate": lambda: F.min("commission_rate"),
    "estimated_premium": _estimated_premium,
    "estimated_commission": lambda: (
        _estimated_premium().cast("double") * F.min("commission_rate") / 100
    ),
    "latest_claim_date": lambda: F.max("claim_date"),
    "lifetime_value": lambda: F.max("lifetime_value"),
    "average_customer_lifetime_value": _average_lifetime_value,
    "unique_customers": lambda: count_distinct("customer_id"),
    "claims_per_customer": lambda: F.round(
        ratio(_claims(), count_distinct("customer_id")), 2
    ),
}
