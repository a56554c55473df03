"""Initial profiling of newly delivered source data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lossbook.profiling.delivery import summarise_delivery
from lossbook.sources import schemas
from lossbook.sources.tables import conform_to_schema

log = logging.getLogger(__name__)


def profile_sources(
    spark: SparkSession, claims_path: str, customers_path: str, products_path: str
) -> DataFrame:
    """Log each source's raw schema and return a one-row profile of the sources."""

    def load_source(path: str, schema: StructType) -> DataFrame:
        raw_df = spark.read.parquet(path)
        log.info("schema of %s: %s", path, raw_df.schema.simpleString())
        return conform_to_schema(raw_df, schema, path)

    return summarise_delivery(
        load_source(claims_path, schemas.CLAIMS),
        load_source(customers_path, schemas.CUSTOMERS),
        load_source(products_path, schemas.PRODUCTS),
    )
