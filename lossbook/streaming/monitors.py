"""Running metrics on the claim feed. Each micro-batch applies its delta to the previous totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    lit,
    unix_date,
    when,
)

from lossbook.functions.money import money_sum_or_zero
from lossbook.functions.ratios import sum_or_zero
from lossbook.marts.definitions import in_portfolio
from lossbook.operators.joins import lookup
from lossbook.operators.reshape import named, union_all
from lossbook.operators.survivors import last_row_per_key
from lossbook.plans.customers import get_known_customer_ids
from lossbook.plans.fact import join_product_versions, prepare_claims
from lossbook.quality.checks import build_claim_checks
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import materialize
from lossbook.sources.keyed_table import KeyedTable
from lossbook.sources.schemas import CLAIM_UPDATES, MESSAGE_ORDER
from lossbook.streaming.job import BatchPartitionedTable, StreamJob


class PortfolioMetricsStream(StreamJob):
    """Maintains claim counts, total amounts and status counts per portfolio and country.

    Only the latest state of each claim is counted: an update retracts its previous contribution.
    """

    schema = CLAIM_UPDATES

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        products: DataFrame,
        rules: BusinessRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, root)
        self.products = products
        self.rules = rules
        self.claims = KeyedTable(
            spark, self.folder("claims"), ["claim_id"], unique=True
        )
        self.figures = KeyedTable(
            spark, self.folder("figures"), ["portfolio", "claim_country"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return prepare_claims(
            stream_df.filter(col("claim_id").isNotNull()).drop("customer_id")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.claims.merge(
            batch_df,
            lambda df: last_row_per_key(df, ["claim_id"], MESSAGE_ORDER),
            batch_id,
        )
        if batch_id == 0:
            contributions = [self._contribution(self.claims.read(batch_id), 1)]
        else:
            contributions = [
                self.figures.read(batch_id - 1),
                self._contribution(self.claims.rows_for(batch_df, batch_id - 1), -1),
                self._contribution(self.claims.rows_for(batch_df, batch_id), 1),
            ]
        metrics_df = (
            union_all(contributions)
            .groupBy(self.figures.keys)
            .agg(
                F.sum("claim_count").alias("claim_count"),
                money_sum_or_zero("total_claim_amount").alias("total_claim_amount"),
                *[sum_or_zero(name).alias(name) for name in self._statuses()],
            )
        )
        self.figures.replace(metrics_df.filter(col("claim_count") > 0), batch_id)

    def result(self) -> DataFrame:
        return self.figures.read()

    def _statuses(self) -> dict[str, str]:
        status_keys = ("approved", "rejected", "pending")
        return {f"{key}_claims": self.rules.claim_status[key] for key in status_keys}

    def _contribution(self, claims_df: DataFrame, sign: int) -> DataFrame:
        portfolios = [
            when(in_portfolio(name, self.rules), name) for name in self.rules.portfolios
        ]
        status_counts = {
            name: when(col("status") == status, sign)
            for name, status in self._statuses().items()
        }
        deltas_df = join_product_versions(claims_df, self.products).select(
            explode(array(*portfolios)).alias("portfolio"),
            "claim_country",
            lit(sign).alias("claim_count"),
            (col("claim_amount") * sign).alias("total_claim_amount"),
            *named(status_counts),
        )
        return deltas_df.filter(col("portfolio").isNotNull())


class QualityMonitorStream(StreamJob):
    """Maintains daily counts of deliveries, distinct messages, failed checks and unknown customers.

    A message can be redelivered arbitrarily late, so every message is logged. Duplicates share the
    same ``updated_at``, so the log is partitioned by day and each batch reads only the partitions
    for the days it contains. Known customer IDs are materialized once at startup.
    """

    schema = CLAIM_UPDATES

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        customers: DataFrame,
        rules: BusinessRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, root)
        self.known_ids = materialize(get_known_customer_ids(customers))
        self.faults = {
            "null_claim_ids": col("claim_id").isNull(),
            **build_claim_checks(rules),
        }
        self.log = BatchPartitionedTable(spark, self.folder("messages"), ["epoch_day"])
        self.days = KeyedTable(spark, self.folder("days"), ["day"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        epoch_day = unix_date(col("updated_at").cast("date")).alias("epoch_day")
        return stream_df.select(
            "update_id", epoch_day, "customer_id", *named(self.faults)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        count_dfs = [
            self._counts(self.log.append(self._messages(batch_df, batch_id), batch_id))
        ]
        if batch_id > 0:
            count_dfs.append(self.days.read(batch_id - 1))
        metric_columns = ("deliveries", "messages", *self.faults, "unmatched_customers")
        agg_exprs = [sum_or_zero(name).alias(name) for name in metric_columns]
        self.days.replace(union_all(count_dfs).groupBy("day").agg(*agg_exprs), batch_id)

    def result(self) -> DataFrame:
        return self.days.read()

    def _messages(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch, counting ``deliveries`` and marking unseen messages as ``new``."""
        messages_df = batch_df.groupBy(batch_df.columns).agg(
            count("*").alias("deliveries")
        )
        batch_days = (
            batch_df.select("epoch_day").distinct().collect() if batch_id else []
        )
        history_df = self.log.read_partitions(
            (day for (day,) in batch_days), before=batch_id
        )
        if history_df is None:
            return messages_df.withColumn("new", lit(True))
        seen_df = history_df.filter("new").select("update_id", lit(False).alias("new"))
        return messages_df.join(seen_df, "update_id", "left").fillna({"new": True})

    def _counts(self, messages_df: DataFrame) -> DataFrame:
        """Return each message's daily count increments. Duplicates only add to ``deliveries``."""
        known_ids_df = self.known_ids.withColumn("known", lit(True))
        flags = {name: col(name) for name in self.faults}
        flags |= {"messages": lit(True), "unmatched_customers": col("known").isNull()}
        return lookup(messages_df, known_ids_df, ["customer_id"]).select(
            date_from_unix_date("epoch_day").alias("day"),
            "deliveries",
            *[
                (col("new") & flag).cast("int").alias(name)
                for name, flag in flags.items()
            ],
        )
