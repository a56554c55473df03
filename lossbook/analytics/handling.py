"""Claim status transitions and time to decision."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, datediff, product

from lossbook.functions.dates import hours_between
from lossbook.operators.ordered import with_previous
from lossbook.operators.survivors import first_row_per_key
from lossbook.plans.feeds import with_first_decision
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.sources.schemas import MESSAGE_ORDER


def status_transitions(claim_updates: DataFrame) -> DataFrame:
    """Count status transitions between a claim's messages, with mean and maximum hours elapsed."""
    messages = claim_updates.filter(col("claim_id").isNotNull())
    hours = hours_between("previous.updated_at", "updated_at")
    return (
        with_previous(messages, ["claim_id"], [*MESSAGE_ORDER, "status"])
        .filter(col("previous").isNotNull())
        .groupBy(
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            avg(hours).alias("average_hours"),
            F.max(hours).alias("longest_hours"),
        )
    )


def undecided_share_by_day(
    claim_updates: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the share of pending claims still undecided, by claim type and days since opening.

    Averaging over decided claims underestimates the wait, because the slowest are still open. This
    Kaplan-Meier estimate treats open claims as right-censored on the last day of the feed.
    """
    messages = claim_updates.filter(col("claim_id").isNotNull())
    decisions = messages.filter(col("status").isin(rules.approved, rules.rejected))
    pending = messages.filter(col("status") == rules.pending).select(
        "claim_id", col("updated_at").alias("opened_at"), "update_id", "claim_type"
    )
    opened = first_row_per_key(pending, ["claim_id"], ["opened_at", "update_id"]).drop(
        "update_id"
    )

    observed_until = coalesce(
        "decided_at", claim_updates.agg(F.max("updated_at")).scalar()
    )
    days_waited = datediff(observed_until.cast("date"), col("opened_at").cast("date"))
    type_window = Window.partitionBy("claim_type")
    cumulative_window = type_window.orderBy("days_waited")
    exits = col("decided_claims") + col("open_claims")
    at_risk = (
        F.sum(exits).over(type_window) - F.sum(exits).over(cumulative_window) + exits
    )
    conditional_survival = 1 - col("decided_claims") / col("waiting_claims")
    return (
        with_first_decision(opened, decisions)
        .withColumn("days_waited", days_waited)
        .groupBy("claim_type", "days_waited")
        .agg(
            count("decided_at").alias("decided_claims"),
            count_if(col("decided_at").isNull()).alias("open_claims"),
        )
        .withColumn("waiting_claims", at_risk)
        .withColumn(
            "undecided_share", product(conditional_survival).over(cumulative_window)
        )
    )
