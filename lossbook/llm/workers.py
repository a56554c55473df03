"""Helpers for running this package's Arrow functions on Spark executors."""

import io
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from lossbook.llm.text import pieces
from lossbook.runtime.scratch import create_scratch_folder
from lossbook.runtime.storage import join_path, write_bytes

# With Spark's default, a batch of long documents can reach 64 MB, and a task holds several copies.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 1024 * 1024

_ARCHIVE_NAME = "lossbook-workers.zip"
_upload_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to the executors and cap the Arrow batch size unless already set."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    package_path = Path(__file__).parents[1]
    with _upload_lock:
        # If the package is not a directory, it was loaded from an archive that Spark distributes.
        if (
            package_path.is_dir()
            and _ARCHIVE_NAME not in spark.sparkContext._python_includes
        ):
            archive_path = join_path(
                create_scratch_folder(spark, "code"), _ARCHIVE_NAME
            )
            write_bytes(spark, archive_path, _zip_library(package_path))
            spark.sparkContext.addPyFile(archive_path)


def map_texts(
    spark: SparkSession,
    text_col: str,
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    chunk_bytes: int = 1024 * 1024,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in chunks that never split a value.

    Nulls are passed to ``func`` as empty strings.
    """
    prepare_workers(spark)

    @arrow_udf(return_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in pieces(texts, chunk_bytes)])

    # Mark the UDF nondeterministic so the optimiser does not copy it into each filter on its result.
    return map_batch.asNondeterministic()(col(text_col).cast("string"))


def _zip_library(package_path: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for file in sorted(
            [*package_path.rglob("*.py"), *package_path.rglob("*.json")]
        ):
            archive.write(file, file.relative_to(package_path.parent))
    return buffer.getvalue()
