"""Lazy transformations that apply the claim and customer change feeds to the extracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, date_sub, lag, lead, row_number

from lossbook.operators.joins import lookup
from lossbook.operators.reshape import union_all
from lossbook.operators.survivors import first_row_per_key, last_row_per_key
from lossbook.plans.customers import conform_customers
from lossbook.sources.schemas import MESSAGE_ORDER


def get_latest_claim_messages(claim_updates: DataFrame) -> DataFrame:
    """Return the latest message for each claim, ignoring messages with a null ``claim_id``."""
    valid_updates = claim_updates.filter(col("claim_id").isNotNull())
    return last_row_per_key(valid_updates, ["claim_id"], MESSAGE_ORDER)


def upsert_claims(claims: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the output of :func:`get_latest_claim_messages`, replacing all rows of matching IDs."""
    unchanged_claims = lookup(
        claims, latest_updates.select("claim_id"), ["claim_id"], "left_anti"
    )
    return unchanged_claims.unionByName(latest_updates.select(claims.columns))


def with_first_decision(opened_claims: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add each claim's first ``decision`` at or after ``opened_at``, and its ``decided_at``."""
    decisions = decisions.select("claim_id", *MESSAGE_ORDER, "status")
    at_or_after_open = col("updated_at") >= col("opened_at")
    candidates = lookup(
        decisions, opened_claims, ["claim_id"], "left_semi", where=at_or_after_open
    )
    first_decisions = first_row_per_key(candidates, ["claim_id"], MESSAGE_ORDER).select(
        "claim_id",
        col("status").alias("decision"),
        col("updated_at").alias("decided_at"),
    )
    return opened_claims.join(first_decisions, "claim_id", "left")


def build_daily_states(messages: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Return end-of-day ``attributes`` for each non-null key and each ``day`` it was updated."""
    dated_messages = messages.filter(col(key).isNotNull()).select(
        key, col("updated_at").cast("date").alias("day"), *MESSAGE_ORDER, *attributes
    )
    return last_row_per_key(dated_messages, [key, "day"], MESSAGE_ORDER).drop(
        *MESSAGE_ORDER
    )


def build_tier_states(customers: DataFrame, customer_updates: DataFrame) -> DataFrame:
    """Return customer tiers by effective ``day``, which is null for the extract's initial tier."""
    initial_tiers = conform_customers(customers).select("customer_id", "tier")
    return union_all(
        [build_daily_states(customer_updates, "customer_id", "tier"), initial_tiers]
    )


def build_tier_history(customers: DataFrame, customer_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 customer tier history with numbered versions and no gaps or overlaps.

    The window functions process at most one row per customer per day, regardless of message volume.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(asc_nulls_first("day"))
    tier_changed = ~col("tier").eqNullSafe(lag("tier").over(customer_window))
    next_start = lead("day").over(customer_window)
    return (
        build_tier_states(customers, customer_updates)
        .withColumn(
            "opens_version", (row_number().over(customer_window) == 1) | tier_changed
        )
        .filter("opens_version")
        .select(
            "customer_id",
            row_number().over(customer_window).cast("bigint").alias("version"),
            "tier",
            col("day").alias("effective_date"),
            date_sub(next_start, 1).alias("end_date"),
            next_start.isNull().alias("is_current"),
        )
    )
