"""Incremental refresh of the claim fact table, stored as Parquet and partitioned by claim month.

A refresh reads the stored rows, so it needs neither the extract nor earlier messages. It stages the
new contents of the affected partitions, records those months in a manifest, and only then
overwrites them. If a refresh fails after writing the manifest, the next one completes the commit.
Staging data and metadata are kept in a directory that readers of the fact table ignore::

    claim_month=2024-01/
    _refresh/layout/      the fact table's schema, needed when all partitions are empty
    _refresh/applied/     the last applied message for each claim
    _refresh/rows/        the staged partitions of the latest refresh
    _refresh/messages/    the messages applied by that refresh
    _refresh/months/      its manifest, at the version ``applied`` will have after the commit
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, when

from lossbook.functions.dates import month_label, month_number
from lossbook.functions.money import money_sum
from lossbook.incremental.applied import (
    get_applied_messages_table,
    filter_unapplied_messages,
)
from lossbook.operators.key_filter import BloomFilterJoin, prefilter_dimension
from lossbook.plans.fact import (
    join_customers,
    join_product_versions,
    prepare_claims,
    select_customer_columns,
)
from lossbook.plans.feeds import get_latest_claim_messages
from lossbook.runtime.scratch import materialize
from lossbook.runtime.storage import join_path
from lossbook.runtime.tasks import limit_task_size
from lossbook.sources.keyed_table import KeyedTable
from lossbook.sources.schemas import CLAIM_UPDATES, MESSAGE_ORDER

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# This sort order favours Parquet's run-length encoding for products and delta encoding for customers.
_SORT_COLUMNS = ("claim_month", "claim_type", "customer_id")
_FILE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
# Large enough to avoid small files, and small enough to sort in memory.
_SHUFFLE_BYTES = 32 * 1024 * 1024

# Partition values as ``yyyy-MM``, with ``None`` for claims without a date.
Months = set[str | None]


class MonthlyFact:
    """The month-partitioned fact table at ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._applied = get_applied_messages_table(spark, self._folder("applied"))
        self._planned = KeyedTable(spark, self._folder("months"), ["claim_month"])

    def store(
        self, claims: DataFrame, customer_dim: DataFrame, products: DataFrame
    ) -> None:
        """Build the fact table from ``claims`` and overwrite everything under the path."""
        with self._tasks_for(claims):
            fact = _build_monthly_fact(claims, customer_dim, products)
            _write_months(fact, self.path, "static")
        fact.limit(0).write.parquet(self._folder("layout"))

    def read(self) -> DataFrame:
        """Read the fact table, including the ``claim_month`` partition column."""
        return self._read(self.path)

    def totals(self) -> DataFrame:
        """Return the row count (``rows``) and total claim amount (``amount``) for each month."""
        aggregations = [
            count("*").alias("rows"),
            money_sum("claim_amount").alias("amount"),
        ]
        return self.read().groupBy("claim_month").agg(*aggregations)

    def apply_claims(
        self, claim_updates: DataFrame, customer_dim: DataFrame, products: DataFrame
    ) -> Months:
        """Upsert claims from the unapplied messages and return the rewritten months.

        If a claim moves to another month, both its old and new partitions are rewritten. Only claim
        ids are read from other partitions, and only the messages are joined to the dimensions.
        """
        recovered_months = self._finish()
        with limit_task_size(self.spark, shuffle_bytes=_SHUFFLE_BYTES):
            updates = materialize(
                get_latest_claim_messages(
                    filter_unapplied_messages(claim_updates, self._applied)
                )
            )
        min_id, max_id = updates.agg(F.min("claim_id"), F.max("claim_id")).first()
        if min_id is None:
            return recovered_months
        fact = self.read()
        with self._tasks_for(fact):
            claim_join = BloomFilterJoin(fact, updates.select("claim_id"), "claim_id")
            candidates = fact.filter(col("claim_id").between(min_id, max_id))
            old_months = claim_join.join(candidates, "left_semi").select("claim_month")
            affected_months = _collect_months(
                old_months.union(updates.select(_claim_month()))
            )
            unchanged = claim_join.join(
                fact.filter(is_in_months(col("claim_month"), affected_months)),
                "left_anti",
            )
            claimants = prefilter_dimension(customer_dim, updates, "customer_id")
            upserts = _build_monthly_fact(
                updates.drop(*MESSAGE_ORDER), claimants, products
            )
            return recovered_months | self._replace(
                affected_months, unchanged.unionByName(upserts), updates
            )

    def apply_customers(self, customer_dim: DataFrame) -> Months:
        """Update the given customers' attributes in the fact table and return the rewritten months.

        Partitions that are already up to date are skipped, so the operation is idempotent.
        """
        recovered_months = self._finish()
        fact = self.read()
        attributes = select_customer_columns(customer_dim)
        attr_names = attributes.drop("customer_id").columns
        attr_struct = struct(*attr_names)
        current_attrs = attributes.select("customer_id", attr_struct.alias("_present"))
        is_changed = ~attr_struct.eqNullSafe(col("_present"))
        merged_attrs = coalesce("_present", attr_struct)
        empty_messages = self.spark.range(0).select(
            lit(None).cast(CLAIM_UPDATES).alias("message")
        )
        with self._tasks_for(fact):
            customer_join = BloomFilterJoin(fact, current_attrs, "customer_id")
            affected_months = _collect_months(
                customer_join.join(fact, "left_semi", is_changed)
            )
            if not affected_months:
                return recovered_months
            partition_rows = fact.filter(
                is_in_months(col("claim_month"), affected_months)
            )
            rows = customer_join.join(partition_rows, where=is_changed)
            rows = rows.withColumns(
                {name: merged_attrs[name] for name in attr_names}
            ).drop("_present")
            return recovered_months | self._replace(
                affected_months, rows, empty_messages.select("message.*")
            )

    def _tasks_for(self, rows: DataFrame) -> AbstractContextManager[None]:
        return limit_task_size(self.spark, rows.count(), _SHUFFLE_BYTES)

    def _replace(self, months: Months, rows: DataFrame, messages: DataFrame) -> Months:
        _write_months(rows, self._folder("rows"), "static")
        high_water_marks = messages.select("claim_id", *MESSAGE_ORDER)
        high_water_marks.write.parquet(self._folder("messages"), mode="overwrite")
        month_col = explode(lit(list(months)).cast("array<string>")).alias(
            "claim_month"
        )
        version = self._applied.latest_version() + 1
        self._planned.replace(
            self.spark.range(1, numPartitions=1).select(month_col), version
        )
        return self._finish()

    def _finish(self) -> Months:
        """Commit any pending staged partitions and return their months."""
        version = self._planned.latest_version()
        if version <= self._applied.latest_version():
            return set()
        months = _collect_months(self._planned.read())
        staged = self._read(self._folder("rows"))
        _write_months(staged, self.path, "dynamic")
        # Dynamic partition overwrite skips partitions with no new rows, so truncate them explicitly.
        for month in months - _collect_months(staged):
            partition_path = join_path(
                self.path, f"claim_month={month or _NULL_PARTITION}"
            )
            staged.drop("claim_month").limit(0).write.parquet(
                partition_path, mode="overwrite"
            )
        self._applied.upsert(self.spark.read.parquet(self._folder("messages")), version)
        return months

    def _read(self, path: str) -> DataFrame:
        schema = self.spark.read.parquet(self._folder("layout")).schema
        return self.spark.read.schema(schema).parquet(path)

    def _folder(self, name: str) -> str:
        return join_path(self.path, "_refresh", name)


def is_in_months(month: Column, months: Months) -> Column:
    """Return a null-safe predicate for whether ``month`` is in ``months``. It is never null."""
    non_null_months = sorted(months - {None})
    return when(month.isNull(), None in months).otherwise(month.isin(non_null_months))


def _claim_month() -> Column:
    return month_label(month_number("claim_date"))


def _collect_months(rows: DataFrame) -> Months:
    """Collect the distinct months to the driver, which is safe as their cardinality is bounded."""
    return {month for (month,) in rows.select("claim_month").distinct().collect()}


def _build_monthly_fact(
    claims: DataFrame, customer_dim: DataFrame, products: DataFrame
) -> DataFrame:
    enriched = join_customers(prepare_claims(claims), customer_dim)
    # Rebalance to avoid small files and split oversized months. Do it before the product join so
    # that the product columns are not shuffled.
    rebalanced = enriched.withColumn("claim_month", _claim_month()).hint(
        "rebalance", "claim_month"
    )
    return join_product_versions(rebalanced, products)


def _write_months(fact: DataFrame, path: str, overwrite: str) -> None:
    sorted_fact = fact.sortWithinPartitions(*_SORT_COLUMNS)
    writer = sorted_fact.write.options(
        partitionOverwriteMode=overwrite, **_FILE_OPTIONS
    )
    writer.parquet(path, mode="overwrite", partitionBy="claim_month")
