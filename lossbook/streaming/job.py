"""File source, checkpoint and trigger setup shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lossbook.runtime.session import overridden
from lossbook.runtime.storage import (
    find_entries_by_name,
    escape_glob,
    is_file,
    join_path,
)

DEFAULT_FILES_PER_BATCH = 10_000


class StreamJob(ABC):
    """Base class for Parquet streaming jobs that keep their tables and checkpoint under ``root``.

    On restart, Spark replays the uncommitted batch through :meth:`store` with the same batch ID.
    Every job writes batches idempotently, which gives exactly-once semantics.
    """

    schema: ClassVar[StructType]
    output_mode: ClassVar[str] = "append"
    # Session settings that apply to this stream only.
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a prepared micro-batch to the job's tables. Batch IDs start at 0."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output of the batches processed so far."""

    def start(
        self,
        source: str,
        every: str | None = None,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``5 minutes``), or run it once."""
        reader = self.spark.readStream.schema(self.schema)
        stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            self._pattern(source)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.folder("checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self.store)
        )
        with overridden(self.spark, self.settings):
            return writer.start()

    def catch_up(
        self, source: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
    ) -> Self:
        """Process all files that have arrived since the last run, blocking until complete."""
        self.start(source, files_per_batch=files_per_batch).awaitTermination()
        return self

    def folder(self, name: str) -> str:
        """Return the path of a table or checkpoint directory under the job's root."""
        return join_path(self.root, name)

    def _pattern(self, source: str) -> str:
        """Convert a single file's path to a glob, as file streams require a directory or glob."""
        if not is_file(self.spark, source):
            return str(source)
        parent_dir, separator, file_name = escape_glob(source).rpartition("/")
        return f"{parent_dir}{separator}{{{file_name}}}"


class BatchPartitionedTable:
    """A Parquet table partitioned by batch ID. A replayed batch overwrites its own partition.

    ``partition_cols`` are additional partition columns that enable partition pruning.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_cols: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.partitions = list(partition_cols)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return a DataFrame backed by the written files."""
        batch_path = join_path(self.path, f"batch={batch_id}")
        output_df = df.hint("rebalance", *self.partitions) if self.partitions else df
        writer = output_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(batch_path, mode="overwrite", partitionBy=self.partitions)
        return self.spark.read.schema(df.schema).parquet(batch_path)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.spark.read.parquet(self.path).drop("batch")

    def read_partitions(
        self, values: Iterable[object], before: int
    ) -> DataFrame | None:
        """Read rows with a batch ID below ``before`` whose first partition column is in ``values``.

        Only matching partitions are scanned. Returns None if there are none.
        """
        partition_dirs = [f"{self.partitions[0]}={value}" for value in values]
        matches = find_entries_by_name(self.spark, self.path, partition_dirs)
        paths = [
            join_path(self.path, batch_dir, partition_dir)
            for batch_dir, partition_dir in matches
            if int(batch_dir.removeprefix("batch=")) < before
        ]
        return (
            self.spark.read.option("basePath", self.path).parquet(*paths)
            if paths
            else None
        )
