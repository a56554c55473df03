"""A versioned, merge-on-read Parquet table with upserts by key, for change feeds and streams.

Plain Parquet cannot be updated in place, and overwriting a directory that is also being read loses
data if the job fails midway. Each write therefore goes to a new versioned directory, which is
committed only once Spark writes its ``_SUCCESS`` marker::

    000000000000.snapshot/    all rows
    000000000001.changes/     upserted rows, and tombstones for deleted keys

A merge writes only the changes and is atomic to readers. When the deltas grow too large or too
numerous, the next write compacts them into a new snapshot. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lossbook.operators.joins import lookup
from lossbook.operators.reshape import union_all
from lossbook.operators.skew import no_hot_keys
from lossbook.runtime import storage

# Compact when the deltas reach this count, or this fraction of the snapshot's size.
MAX_CHANGE_FOLDERS = 16
MAX_CHANGE_SHARE = 0.5

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_DELETED = "_deleted"


class _Commit(NamedTuple):
    version: int
    kind: str
    path: str


class KeyedTable:
    """A versioned table stored under ``path`` and upserted by ``keys``.

    Existing rows with a null key are never replaced unless ``null_keys`` enables null-safe
    matching. ``unique`` declares that each key has one row, so reads can skip hot key detection.

    Write methods accept an optional ``version``. Rewriting the latest version is a no-op, so
    replays are idempotent for a stream that passes its batch ID. An older version is rejected: it
    means the stream has lost its checkpoint and would silently skip input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        null_keys: bool = False,
        unique: bool = False,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self.null_keys = null_keys
        self._join = {
            "null_safe": null_keys,
            "hot_keys": no_hot_keys if unique else None,
        }

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((commit.version for commit in self._commits()), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self._apply(*self._open(version))

    def rows_for(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the stored rows whose key appears in ``keys_df``.

        Small key sets need no shuffle, and predicate pushdown skips Parquet data outside their
        range. If IDs increase over time, a feed of recent records therefore never scans old ones.
        """
        distinct_keys_df = keys_df.select(self.keys).distinct()
        in_range = lit(True)
        if not self.null_keys:
            first_key = col(self.keys[0])
            in_range = first_key.between(
                *keys_df.agg(F.min(first_key), F.max(first_key)).first()
            )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            candidates_df = rows.filter(in_range)
            return lookup(
                candidates_df, distinct_keys_df, self.keys, "left_semi", **self._join
            )

        snapshot_df, changes_df = self._open(version)
        return self._apply(
            filter_by_keys(snapshot_df),
            None if changes_df is None else filter_by_keys(changes_df),
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, _SNAPSHOT, version)

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all rows of their keys, and delete the keys in ``deleted``."""
        active_commits = self._live()
        if not active_commits:
            self._write(rows, _SNAPSHOT, version)
            return
        changes_df = rows.withColumn(_DELETED, lit(False))
        if deleted is not None:
            changes_df = union_all(
                [changes_df, deleted.select(*self.keys, lit(True).alias(_DELETED))]
            )
        if self._snapshot_is_due(active_commits):
            self._write(
                self._apply(*self._open(pending=changes_df)), _SNAPSHOT, version
            )
        else:
            self._write(changes_df, _CHANGES, version)

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Union incoming rows with existing rows of their keys, apply ``merge_fn`` and upsert."""
        existing_dfs = [self.rows_for(incoming_df)] if self._live() else []
        self.upsert(merge_fn(union_all([incoming_df, *existing_dfs])), version)

    def superseded_folders(self) -> list[str]:
        """Return the directories that are not needed to read the latest two versions.

        The table never deletes files itself. A retention job can delete these directories once no
        reader is using an older version.
        """
        retained = self._live(self.latest_version() - 1) or self._live()
        return [
            commit.path
            for commit in self._commits()
            if commit.version < retained[0].version
        ]

    def _commits(self) -> list[_Commit]:
        commits = []
        for dir_name in storage.list_folders_containing(
            self.spark, self.path, "_SUCCESS"
        ):
            version, _, kind = dir_name.partition(".")
            if version.isdigit() and kind in (_SNAPSHOT, _CHANGES):
                commits.append(
                    _Commit(int(version), kind, storage.join_path(self.path, dir_name))
                )
        return sorted(commits)

    def _live(self, version: int | None = None) -> list[_Commit]:
        """Return the latest snapshot commit and its subsequent deltas, as of ``version``."""
        active_commits: list[_Commit] = []
        for commit in self._commits():
            if version is not None and commit.version > version:
                break
            if commit.kind == _SNAPSHOT:
                active_commits = [commit]
            elif active_commits:
                active_commits.append(commit)
        return active_commits

    def _open(
        self, version: int | None = None, pending: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Load the base snapshot of ``version`` and the latest subsequent change for each key."""
        active_commits = self._live(version)
        if not active_commits:
            raise FileNotFoundError(
                f"no complete version of the table lies under {self.path}"
            )
        snapshot_df, *delta_dfs = [
            self.spark.read.parquet(commit.path) for commit in active_commits
        ]
        if pending is not None:
            delta_dfs.append(pending)
        if len(delta_dfs) < 2:
            return snapshot_df, delta_dfs[0] if delta_dfs else None
        changes_df = union_all(
            df.withColumn("_layer", lit(i)) for i, df in enumerate(delta_dfs)
        )
        is_latest = col("_layer") == F.max("_layer").over(Window.partitionBy(self.keys))
        return snapshot_df, changes_df.withColumn("_newest", is_latest).filter(
            "_newest"
        )

    def _apply(self, snapshot_df: DataFrame, changes_df: DataFrame | None) -> DataFrame:
        if changes_df is None:
            return snapshot_df
        changed_keys_df = changes_df.select(self.keys)
        unchanged_df = lookup(
            snapshot_df, changed_keys_df, self.keys, "left_anti", **self._join
        )
        return unchanged_df.unionByName(
            changes_df.filter(~col(_DELETED)).select(snapshot_df.columns)
        )

    def _snapshot_is_due(self, active_commits: list[_Commit]) -> bool:
        snapshot, *deltas = active_commits
        if not deltas:
            return False
        if len(deltas) >= MAX_CHANGE_FOLDERS:
            return True
        delta_bytes = sum(
            storage.size_in_bytes(self.spark, commit.path) for commit in deltas
        )
        return delta_bytes >= MAX_CHANGE_SHARE * storage.size_in_bytes(
            self.spark, snapshot.path
        )

    def _write(self, rows: DataFrame, kind: str, version: int | None) -> None:
        latest = self.latest_version()
        version = latest + 1 if version is None else version
        if version < latest:
            raise ValueError(
                f"{self.path} is at version {latest}, and cannot take {version}"
            )
        if version > latest:
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(
                storage.join_path(self.path, f"{version:012d}.{kind}"), mode="overwrite"
            )
