"""Streaming jobs that track each claim's latest state and decision latency from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lossbook.functions.dates import hours_between
from lossbook.operators.joins import lookup
from lossbook.operators.survivors import last_row_per_key
from lossbook.plans.feeds import with_first_decision
from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.runtime.scratch import cached
from lossbook.sources.keyed_table import KeyedTable
from lossbook.sources.schemas import CLAIM_UPDATES, CLAIMS, MESSAGE_ORDER
from lossbook.streaming.job import StreamJob


class LatestClaimsStream(StreamJob):
    """Maintains the latest record for each claim and the timestamp of its first update."""

    schema = CLAIM_UPDATES

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.claims = KeyedTable(
            spark, self.folder("claims"), ["claim_id"], unique=True
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        first_seen = col("updated_at").alias("first_updated_at")
        valid_df = stream_df.filter(col("claim_id").isNotNull())
        return valid_df.select(*CLAIMS.names, "update_id", "updated_at", first_seen)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.claims.merge(batch_df, self._latest, batch_id)

    def result(self) -> DataFrame:
        return self.claims.read()

    @staticmethod
    def _latest(updates_df: DataFrame) -> DataFrame:
        first_seen = F.min("first_updated_at")
        return last_row_per_key(
            updates_df, ["claim_id"], MESSAGE_ORDER, first_updated_at=first_seen
        )


class DecisionLatencyStream(StreamJob):
    """Matches each claim's first pending update to the first decision at or after it.

    A late-arriving pending update can move ``opened_at`` back and make any earlier decision the
    first match. Each claim's decisions are therefore retained up to its current match, and a batch
    reads only the decisions for its own claim IDs.
    """

    schema = CLAIM_UPDATES

    def __init__(
        self, spark: SparkSession, root: str, rules: BusinessRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, root)
        self.rules = rules
        self.decisions = KeyedTable(spark, self.folder("candidates"), ["claim_id"])
        self.waits = KeyedTable(spark, self.folder("waits"), ["claim_id"], unique=True)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        statuses = (self.rules.pending, self.rules.approved, self.rules.rejected)
        valid_df = stream_df.filter(
            col("claim_id").isNotNull() & col("status").isin(*statuses)
        )
        return valid_df.select("claim_id", *MESSAGE_ORDER, "status")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_pending = col("status") == self.rules.pending
        opened_at = col("updated_at").alias("opened_at")
        pending_df = batch_df.filter(is_pending).select("claim_id", opened_at)
        decisions_df = batch_df.filter(~is_pending)
        if batch_id > 0:
            existing_df = self.waits.rows_for(batch_df, batch_id - 1)
            pending_df = pending_df.unionByName(existing_df.select(pending_df.columns))
            decisions_df = decisions_df.unionByName(
                self.decisions.rows_for(batch_df, batch_id - 1)
            )
        opened_df = pending_df.groupBy("claim_id").agg(
            F.min("opened_at").alias("opened_at")
        )
        with cached(decisions_df), cached(
            with_first_decision(opened_df, decisions_df)
        ) as joined_df:
            wait_hours = hours_between("opened_at", "decided_at")
            self.waits.upsert(joined_df.withColumn("wait_hours", wait_hours), batch_id)
            is_after_decision = col("updated_at") > col("decided_at")
            candidates_df = lookup(
                decisions_df,
                joined_df,
                ["claim_id"],
                "left_anti",
                where=is_after_decision,
            )
            self.decisions.upsert(candidates_df.distinct(), batch_id)

    def result(self) -> DataFrame:
        return self.waits.read()
