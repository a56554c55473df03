"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lossbook.runtime.session import overridden
from lossbook.runtime.storage import (
    join_path,
    make_temporary_folder,
    remove_temporary_folder,
)

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory accessible to all executors and deleted on application exit."""
    path = join_path(_get_scratch_root(spark), f"lossbook-{label}-{uuid.uuid4().hex}")
    make_temporary_folder(spark, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives the
    optimizer accurate size statistics, which determine whether the result can be broadcast.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "step"))


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest on disk."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state and delete the previous one, which becomes unreadable."""
        checkpoint_dir = create_scratch_folder(rows.sparkSession, "round")
        state_df = _write_and_reload(rows, checkpoint_dir)
        if self._folder:
            remove_temporary_folder(rows.sparkSession, self._folder)
        self._folder = checkpoint_dir
        return state_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost partitions are recomputed."""
    # By default even a small cache keeps all its shuffle partitions, adding overhead to every read.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with overridden(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each action in the context as soon as the action completes.

    Otherwise they remain on disk until the driver's next garbage collection.
    """
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _write_and_reload(rows: DataFrame, directory: str) -> DataFrame:
    path = join_path(directory, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir():
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lossbook-"))
    return sc.getCheckpointDir()
