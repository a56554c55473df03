"""Parquet readers for the source tables."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType

from lossbook.functions.dates import column_as_date, column_as_timestamp_ntz
from lossbook.runtime.storage import join_path
from lossbook.sources import schemas


class MissingColumnsError(ValueError):
    """Raised when a source table is missing required columns."""


def read_source(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory and conform it to ``schema``."""
    return conform_to_schema(spark.read.parquet(path), schema, path)


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the columns of ``schema`` from ``df``, in schema order.

    Date columns may arrive as dates, timestamps or strings and are cast to the declared type;
    unparseable strings become null. All other columns keep their source type.
    """
    if df.schema == schema:
        return df
    if missing := [name for name in schema.names if name not in df.columns]:
        raise MissingColumnsError(
            f"{source_name} lacks the columns {', '.join(missing)}"
        )
    return df.select(
        [_cast_to_declared_type(df, field).alias(field.name) for field in schema]
    )


def _cast_to_declared_type(df: DataFrame, field: StructField) -> Column:
    if field.dataType == DateType():
        return column_as_date(df, field.name)
    if field.dataType == TimestampNTZType():
        return column_as_timestamp_ntz(df, field.name)
    return col(field.name)


class Tables:
    """The source tables of one extract, loaded lazily from ``<source_dir>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self._spark = spark
        self._folder = str(source_dir)

    def path(self, table_name: str) -> str:
        """Return the path of the given table."""
        return join_path(self._folder, f"{table_name}.parquet")

    def extract_paths(self) -> tuple[str, str, str]:
        """Return the paths of the claims, customers and products tables."""
        return self.path("claims"), self.path("customers"), self.path("products")

    @cached_property
    def claims(self) -> DataFrame:
        return read_source(self._spark, self.path("claims"), schemas.CLAIMS)

    @cached_property
    def customers(self) -> DataFrame:
        return read_source(self._spark, self.path("customers"), schemas.CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return read_source(self._spark, self.path("products"), schemas.PRODUCTS)

    @cached_property
    def product_drafts(self) -> DataFrame:
        return read_source(self._spark, self.path("product_drafts"), schemas.PRODUCTS)

    @cached_property
    def claim_updates(self) -> DataFrame:
        return read_source(
            self._spark, self.path("claim_updates"), schemas.CLAIM_UPDATES
        )

    @cached_property
    def customer_updates(self) -> DataFrame:
        return read_source(
            self._spark, self.path("customer_updates"), schemas.CUSTOMER_UPDATES
        )

    def named(self, *table_names: str) -> dict[str, DataFrame]:
        """Return the given tables keyed by name, for reports that process them uniformly."""
        return {name: getattr(self, name) for name in table_names}
