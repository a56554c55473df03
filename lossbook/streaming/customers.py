"""Streaming job that builds the conformed customer dimension from incoming raw records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lossbook.plans.customers import conform_customers
from lossbook.sources import schemas
from lossbook.sources.keyed_table import KeyedTable
from lossbook.streaming.job import StreamJob


class ConformedCustomersStream(StreamJob):
    """Maintains one deduplicated record per customer, with a count of its source records."""

    schema = schemas.CUSTOMERS

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.customers = KeyedTable(
            spark, self.folder("customers"), ["customer_id"], unique=True
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("record_count", lit(1).cast("bigint"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        conform = partial(conform_customers, record_count=F.sum("record_count"))
        self.customers.merge(batch_df, conform, batch_id)

    def result(self) -> DataFrame:
        return self.customers.read()
