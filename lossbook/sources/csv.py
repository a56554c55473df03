"""Round-trip-safe, single-file CSV I/O for spreadsheets and dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lossbook.runtime.scratch import create_scratch_folder
from lossbook.runtime.storage import copy_single_part_file, join_path

# RFC 4180 quoting. By default Spark escapes with a backslash and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "emptyValue": "",
}


def write_csv_file(rows: DataFrame, path: str) -> None:
    """Write a small DataFrame to a single CSV file with a header, overwriting any existing file.

    Nulls and empty strings are both written as empty fields. The output is computed in parallel and
    fully staged before the target is modified; only the final write runs in a single task.
    """
    spark = rows.sparkSession
    staging_dir = join_path(create_scratch_folder(spark, "csv"), "rows")
    rows.repartition(1).write.options(**_CSV_OPTIONS).csv(staging_dir)
    copy_single_part_file(spark, staging_dir, path)


def read_csv_file(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV file, failing on a mismatched header or malformed value instead of using null."""
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.options(**_CSV_OPTIONS, **strict_options).schema(schema).csv(path)
