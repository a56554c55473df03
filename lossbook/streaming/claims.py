"""Streaming jobs that build the fact table, monthly mart and episodes from incoming claims."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lossbook.functions.money import money_sum
from lossbook.marts.definitions import MARTS
from lossbook.marts.tallies import aggregate_counters, add_counters
from lossbook.operators.intervals import merge_intervals, time_slot
from lossbook.plans.customers import conform_customers
from lossbook.plans.fact import join_product_versions, prepare_claims, join_dimensions
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import materialize
from lossbook.sources import schemas
from lossbook.sources.keyed_table import KeyedTable
from lossbook.streaming.job import BatchPartitionedTable, StreamJob


class FactStream(StreamJob):
    """Appends incoming claims to the fact table. Customers are conformed once at startup."""

    schema = schemas.CLAIMS

    def __init__(
        self, spark: SparkSession, root: str, customers: DataFrame, products: DataFrame
    ) -> None:
        super().__init__(spark, root)
        self.conformed = materialize(conform_customers(customers))
        self.products = products
        self.fact = BatchPartitionedTable(spark, self.folder("fact"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.fact.append(
            join_dimensions(batch_df, self.conformed, self.products), batch_id
        )

    def result(self) -> DataFrame:
        return self.fact.read()


class MonthlyMartStream(StreamJob):
    """Maintains the monthly summary mart.

    The state store holds one aggregate per claim type and day, the grain the product join needs.
    State grows with the number of days rather than claims, so it never needs to be evicted.
    """

    schema = schemas.CLAIMS
    output_mode = "complete"
    # Use few partitions: the state is small, and every batch commits every state partition.
    settings = {"spark.sql.shuffle.partitions": "4"}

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
        self.mart = KeyedTable(spark, self.folder("monthly_summary"), ["claim_month"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        counters_df = add_counters(prepare_claims(stream_df), self.rules).withColumn(
            "day", col("claim_date")
        )
        return aggregate_counters(counters_df, "claim_type", "month", "day")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.mart.latest_version():
            # The mart is already written, but Spark commits state only if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
            return
        counters_df = join_product_versions(batch_df, self.products)
        self.mart.replace(
            MARTS["monthly_summary"].build(counters_df, self.rules), batch_id
        )

    def result(self) -> DataFrame:
        return self.mart.read()


class EpisodeStream(StreamJob):
    """Sessionizes each customer's claims into episodes separated by more than ``gap``.

    Incoming claims are pre-aggregated into one partial episode per customer and time slot, which
    bounds the row count for the largest account. These are merged with the customer's existing
    episodes, so a late-arriving claim can bridge two of them.
    """

    schema = schemas.CLAIMS

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = timedelta(days=30)
    ) -> None:
        super().__init__(spark, root)
        self.gap = gap
        self.episodes = KeyedTable(spark, self.folder("episodes"), ["customer_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.dropna(subset=["customer_id", "claim_date"])
        return valid_df.select("customer_id", "claim_date", "claim_amount")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        slots_df = batch_df.groupBy(
            "customer_id", time_slot("claim_date", self.gap).alias("slot")
        ).agg(
            F.min("claim_date").alias("first_claim_at"),
            F.max("claim_date").alias("last_claim_at"),
            count("*").alias("claim_rows"),
            money_sum("claim_amount").alias("total_claim_amount"),
        )
        self.episodes.merge(slots_df.drop("slot"), self._unite, batch_id)

    def result(self) -> DataFrame:
        return self.episodes.read()

    def _unite(self, episodes_df: DataFrame) -> DataFrame:
        return merge_intervals(
            episodes_df,
            "customer_id",
            "first_claim_at",
            "last_claim_at",
            self.gap,
            claim_rows=F.sum("claim_rows"),
            total_claim_amount=money_sum("total_claim_amount"),
        )
