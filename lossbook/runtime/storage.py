"""File utilities for any Hadoop-compatible file system that Spark can access."""

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(root: str, *segments: str) -> str:
    """Join segments as strings; ``pathlib`` would turn ``s3a://bucket`` into ``s3a:/bucket``."""
    return "/".join([str(root).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folders_containing(
    spark: SparkSession, root: str, file_name: str
) -> list[str]:
    """Return the names of the immediate subdirectories of ``root`` that contain ``file_name``."""
    return [dir_name for dir_name, _ in find_entries_by_name(spark, root, [file_name])]


def find_entries_by_name(
    spark: SparkSession, root: str, names: Sequence[str]
) -> list[tuple[str, str]]:
    """Return (subdirectory, name) pairs matching ``<root>/*/<name>``. Names are not escaped."""
    if not names:
        return []
    name_glob = "{" + ",".join(names) + "}"
    fs, pattern = _resolve_hadoop_path(
        spark, join_path(escape_glob(root), "*", name_glob)
    )
    paths = [status.getPath() for status in fs.globStatus(pattern) or []]
    return [(path.getParent().getName(), path.getName()) for path in paths]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def copy_single_part_file(
    spark: SparkSession, source_dir: str, target_path: str
) -> None:
    """Copy the single Spark part file in ``source_dir`` to the file ``target_path``."""
    source_fs, pattern = _resolve_hadoop_path(
        spark, join_path(escape_glob(source_dir), "part-*")
    )
    (part_file,) = source_fs.globStatus(pattern)
    target_fs, target_hadoop_path = _resolve_hadoop_path(spark, target_path)
    if target_fs.getScheme() == "file":
        # Skip Hadoop's .crc file: a stale checksum would fail reads after an external edit.
        target_fs = target_fs.getRawFileSystem()
    delete_source = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        source_fs,
        part_file.getPath(),
        target_fs,
        target_hadoop_path,
        delete_source,
        target_fs.getConf(),
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    overwrite = False
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def change_part_suffix(spark: SparkSession, directory: str, old: str, new: str) -> None:
    """Change the suffix of the Spark part files in ``directory`` from ``old`` to ``new``."""
    fs, pattern = _resolve_hadoop_path(
        spark, join_path(escape_glob(directory), f"part-*{old}")
    )
    for part_file in fs.globStatus(pattern) or []:
        _, target = _resolve_hadoop_path(
            spark, part_file.getPath().toString().removesuffix(old) + new
        )
        if not fs.rename(part_file.getPath(), target):
            raise OSError(f"cannot create {target}")


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. It must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory created by :func:`make_temporary_folder`. No-op for any other path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        recursive = True
        fs.delete(hadoop_path, recursive)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
