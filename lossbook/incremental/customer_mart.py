"""The stored customer mart, refreshed only in the groups that the claim feed touches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from lossbook.functions.money import rounded_cents
from lossbook.incremental.applied import (
    get_applied_messages_table,
    filter_unapplied_messages,
)
from lossbook.incremental.changes import DELETED, INSERTED, UPDATED
from lossbook.marts.customers import customer_mart
from lossbook.operators.joins import join_on, lookup
from lossbook.operators.reshape import union_all
from lossbook.operators.skew import HotKeySource, lazy_hot_keys, no_hot_keys
from lossbook.plans.feeds import get_latest_claim_messages
from lossbook.runtime.scratch import materialize
from lossbook.runtime.storage import join_path
from lossbook.sources.keyed_table import KeyedTable

_GROUP_KEYS = ["customer_id", "claim_country"]
# Maps each metric name in the change report to its mart column.
_REPORTED_METRICS = {
    "claims": "claim_count",
    "amount": "total_claim_amount",
    "latest": "latest_claim_date",
}


def customer_mart_table(spark: SparkSession, path: str) -> KeyedTable:
    """The customer mart, in which claims without a customer or country form groups too."""
    return KeyedTable(spark, path, _GROUP_KEYS, null_keys=True, unique=True)


def store_customer_mart(
    table: KeyedTable,
    claims: DataFrame,
    conformed_customers: DataFrame,
    products: DataFrame,
) -> None:
    """Initialize the mart from an extract and clear the applied messages table."""
    applied_table = _get_applied_table(table)
    if applied_table.latest_version() >= 0:
        applied_table.replace(applied_table.read().limit(0))
    table.replace(customer_mart(claims, conformed_customers, products))


def refresh_customer_mart(
    table: KeyedTable,
    claims: DataFrame,
    claim_updates: DataFrame,
    conformed_customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Insert, update and delete mart rows based on the claim feed, and return a change report.

    ``claims`` is the extract used to initialize the mart. Previously applied messages may be
    omitted and are ignored if present. After an interrupted run, retry with the same messages.
    If there are no new messages, the claims are not read and nothing is written.

    The latest claim date is not a subtractable aggregate, so every group that an updated claim has
    belonged to (previous, intermediate or new) is recomputed from all of its current claims.
    """
    applied_table = _get_applied_table(table)
    updates = materialize(filter_unapplied_messages(claim_updates, applied_table))
    if updates.isEmpty():
        empty_mart = table.read().limit(0)
        return _build_change_report(_get_changed_rows(empty_mart, empty_mart))
    latest_updates = materialize(get_latest_claim_messages(updates))
    prior_updates = (
        applied_table.read()
        if applied_table.latest_version() >= 0
        else latest_updates.limit(0)
    )
    hot_ids = lazy_hot_keys(claims, ["claim_id"])

    def filter_by_claim_id(
        df: DataFrame, how: str, other: DataFrame, hot_keys: HotKeySource
    ) -> DataFrame:
        claim_ids = other.select("claim_id")
        return lookup(
            df, claim_ids, ["claim_id"], how, few_keys=True, hot_keys=hot_keys
        )

    superseded_claims = filter_by_claim_id(claims, "left_semi", latest_updates, hot_ids)
    superseded_updates = filter_by_claim_id(
        prior_updates, "left_semi", latest_updates, no_hot_keys
    )
    group_keys = ["customer_id", "country"]
    affected_groups = materialize(
        union_all([superseded_claims, superseded_updates, updates])
        .select(group_keys)
        .distinct()
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return lookup(
            df, affected_groups, group_keys, "left_semi", null_safe=True, few_keys=True
        )

    retained_claims = filter_by_claim_id(
        filter_affected(claims),
        "left_anti",
        prior_updates.unionByName(latest_updates),
        hot_ids,
    )
    retained_updates = filter_by_claim_id(
        filter_affected(prior_updates), "left_anti", latest_updates, no_hot_keys
    )
    current_claims = union_all(
        [retained_claims, retained_updates, latest_updates]
    ).select(claims.columns)
    customer_ids = affected_groups.select("customer_id")
    affected_customers = lookup(
        conformed_customers,
        customer_ids,
        customer_ids.columns,
        "left_semi",
        few_keys=True,
        hot_keys=no_hot_keys,
    )
    before = table.rows_for(affected_groups.toDF(*_GROUP_KEYS))
    changes = materialize(
        _get_changed_rows(
            before, customer_mart(current_claims, affected_customers, products)
        )
    )

    is_deleted = col("after").isNull()
    deleted = changes.filter(is_deleted).select("before.*")
    table.upsert(changes.filter(~is_deleted).select("after.*"), deleted=deleted)
    applied_table.upsert(latest_updates)
    return _build_change_report(changes)


def _get_applied_table(table: KeyedTable) -> KeyedTable:
    return get_applied_messages_table(table.spark, join_path(table.path, "applied"))


def _get_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    joined = join_on(
        before.select(*_GROUP_KEYS, struct(*after.columns).alias("before")),
        after.select(*_GROUP_KEYS, struct(*after.columns).alias("after")),
        _GROUP_KEYS,
        "full",
        null_safe=True,
    )
    return joined.filter(~col("before").eqNullSafe(col("after"))).select(
        "before", "after"
    )


def _build_change_report(changes: DataFrame) -> DataFrame:
    def get_metrics(side: str) -> Column:
        row = col(side)
        cents = rounded_cents(row["total_claim_amount"])
        return struct(row["claim_count"], row["latest_claim_date"], cents)

    change_type = (
        when(col("before").isNull(), INSERTED)
        .when(col("after").isNull(), DELETED)
        .when(get_metrics("before") != get_metrics("after"), UPDATED)
    )
    return changes.filter(change_type.isNotNull()).select(
        *[coalesce(f"after.{key}", f"before.{key}").alias(key) for key in _GROUP_KEYS],
        change_type.alias("change"),
        *[
            col(f"{side}.{metric_col}").alias(f"{name}_{side}")
            for name, metric_col in _REPORTED_METRICS.items()
            for side in ("before", "after")
        ],
    )
