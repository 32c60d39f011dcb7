"""Parquet tables with atomic, idempotent writes.

Each write goes to a new directory under ``data/`` and becomes visible once it is recorded in the
commit log, so an interrupted write leaves the table unchanged. A write's label is its idempotency
key: a labeled write is applied only once, even if retried. Upserts store only the changed rows
(merge-on-read), so their cost scales with the size of the change rather than the table.

If two writers conflict, the second to commit fails. Data directories are never modified or deleted,
so a DataFrame returned by ``read`` is a consistent snapshot of the table.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, lit, row_number

from starsift.schemas import Schema, add_missing_columns, conform, ddl, empty_table
from starsift.sources.commit_log import Commit, CommitLog
from starsift.sources.filesystem import Folder
from starsift.sources.scratch import materialize

# Tombstone flag: upserting a row with this column set to true deletes its key from the table.
DELETED = "_deleted"

_CHANGE_COLUMNS = {DELETED: "boolean", "_version": "int"}
_UPSERTS_BEFORE_MERGING = 8
_CHANGED_SHARE_WORTH_A_REWRITE = 0.25
_BYTES_WORTH_PRUNING = 16 * 1024 * 1024
_KEY_RANGES = 32


class WriteAttempt(NamedTuple):
    """A pending write that commits only if the table is still at version ``after``."""

    name: str
    after: int


class StoredTable:
    """A table at ``path``. ``keys`` are the non-null primary key columns used for upserts."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._log = CommitLog(spark, path)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in ``matching``.

        For a small batch, the key filter runs during the scan, so unmatched rows are not shuffled.
        For a large table, key ranges also prune files and row groups with no matching keys.
        """
        commits = self.live_commits()
        filter_keys = (
            (lambda rows: rows)
            if matching is None
            else self._having_keys(matching, commits)
        )
        base_df = filter_keys(
            self.written_by([commit for commit in commits if commit.kind != "upsert"])
        )
        upserts = [commit for commit in commits if commit.kind == "upsert"]
        if not upserts:
            return base_df
        changes_df = filter_keys(self._changes(upserts))
        unchanged_df = base_df.join(
            changes_df.select(*self.keys), self.keys, "left_anti"
        )
        changes_df = self._newest(changes_df) if len(upserts) > 1 else changes_df
        return (
            changes_df.filter(f"{DELETED} IS NOT TRUE")
            .select(*self.schema)
            .unionByName(unchanged_df)
        )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._log.latest() > 0

    def history(self) -> list[Commit]:
        """Return the commits since the table was last replaced, oldest first."""
        latest_version = self._log.latest()
        first_version = self._log[latest_version].first if latest_version else 1
        return [
            self._log[version] for version in range(first_version, latest_version + 1)
        ]

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current snapshot, oldest first."""
        commits, version = [], self._log.latest()
        while version:
            commits.append(self._log[version])
            version = commits[-1].previous
        return commits[::-1]

    def has(self, label: str) -> bool:
        """Return whether the table's history includes a commit with this label."""
        return self._log.labelled(label) is not None

    def written_by(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by ``commits``, ignoring later updates and deletes."""
        return self._read_folders(commits, self.schema)

    def begin(self) -> WriteAttempt:
        """Start an optimistic transaction based on the current table version."""
        return WriteAttempt(uuid.uuid4().hex[:12], self._log.latest())

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and reset its labels. Return the written rows."""
        return self._write("replace", rows, label, self.begin(), previous=0)

    def append(
        self, rows: DataFrame, label: str = "", attempt: WriteAttempt | None = None
    ) -> DataFrame:
        """Append rows whose keys must never have been in the table. Return the written rows."""
        attempt = attempt or self.begin()
        return self._write("append", rows, label, attempt, previous=attempt.after)

    def upsert(
        self, rows: DataFrame, label: str = "", attempt: WriteAttempt | None = None
    ) -> DataFrame:
        """Insert, update or delete (see ``DELETED``) one row per key. Return the written rows."""
        if not self.keys:
            raise ValueError(f"{self.path} has no key to upsert by")
        attempt = attempt or self.begin()
        sorted_df = rows.sortWithinPartitions(*self.keys)
        written_df = self._write(
            "upsert", sorted_df, label, attempt, previous=attempt.after
        )
        self._merge_changes()
        return written_df

    def compact(self) -> None:
        """Rewrite the table as a single Parquet directory sorted by key to speed up reads."""
        attempt, df = self.begin(), self.read()
        df = df.sort(*self.keys) if self.keys else df
        self._write("compact", df, "", attempt, previous=0)

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted directories, safe to delete while no job uses the table."""
        live_dirs = {commit.folder for commit in self.live_commits()}
        names = Folder(self.spark, f"{self.path}/data").names()
        return [f"{self.path}/data/{name}" for name in names if name not in live_dirs]

    def _having_keys(
        self, batch: DataFrame, commits: Sequence[Commit]
    ) -> Callable[[DataFrame], DataFrame]:
        keys_df, in_range = batch.select(*self.keys).distinct(), lit(True)
        if _total_size(commits) >= _BYTES_WORTH_PRUNING:
            # Materialize the keys so Spark knows their size when deciding whether to broadcast.
            keys_df = materialize(keys_df, "batch-keys")
            if self.schema[self.keys[0]] == "bigint":
                in_range = _within_ranges(keys_df, self.keys[0])
        return lambda rows: (
            rows.filter(in_range)
            .join(keys_df, self.keys, "left_semi")
            .select(*rows.columns)
        )

    def _merge_changes(self) -> None:
        """Compact accumulated upserts, using size-tiered merging to limit write amplification."""
        attempt = self.begin()
        commits = self.live_commits()
        upserts = [commit for commit in commits if commit.kind == "upsert"]
        if len(upserts) < _UPSERTS_BEFORE_MERGING:
            return
        if _total_size(upserts) >= _CHANGED_SHARE_WORTH_A_REWRITE * _total_size(
            commits
        ):
            self.compact()
            return
        to_merge: list[Commit] = []
        for commit in reversed(commits):
            if commit.kind != "upsert" or (
                len(to_merge) > 1 and commit.size > _total_size(to_merge)
            ):
                break
            to_merge.append(commit)
        if len(to_merge) > 1:
            merged_df = self._newest(self._changes(to_merge)).sort(*self.keys)
            self._write(
                "upsert", merged_df, "", attempt, previous=to_merge[-1].previous
            )

    def _write(
        self,
        kind: str,
        rows: DataFrame,
        label: str,
        attempt: WriteAttempt,
        previous: int,
    ) -> DataFrame:
        if label and (existing := self._log.labelled(label)):
            return self.written_by(
                [commit for commit in self.live_commits() if commit == existing]
            )
        version = attempt.after + 1
        first_version = (
            self._log[attempt.after].first
            if attempt.after and kind != "replace"
            else version
        )
        commit = Commit(version, kind, attempt.name, label, previous, first_version)
        schema = self.schema
        if kind == "upsert":
            schema = {**schema, **_CHANGE_COLUMNS}
            rows = add_missing_columns(
                rows.withColumn("_version", lit(version)), _CHANGE_COLUMNS
            )
        folder = Folder(self.spark, f"{self.path}/data/{commit.folder}")
        conform(rows, schema).write.parquet(folder.path)
        self._log.add(commit._replace(size=folder.size()))
        return self.written_by([commit])

    def _changes(self, upserts: Sequence[Commit]) -> DataFrame:
        return self._read_folders(upserts, {**self.schema, **_CHANGE_COLUMNS})

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        # Each upsert has at most one row per key, so the window partitions are small.
        version_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
        return changes_df.withColumn("_age", row_number().over(version_window)).filter(
            "_age = 1"
        )

    def _read_folders(self, commits: Sequence[Commit], schema: Schema) -> DataFrame:
        if not commits:
            return empty_table(self.spark, schema)
        paths = [f"{self.path}/data/{commit.folder}" for commit in commits]
        return self.spark.read.schema(ddl(schema)).parquet(*paths)


def _total_size(commits: Sequence[Commit]) -> int:
    return sum(commit.size for commit in commits)


def _within_ranges(keys: DataFrame, name: str) -> Column:
    """Build a predicate of a few ranges that together cover all values of an integer column."""
    min_key, max_key = keys.agg(F.min(name), F.max(name)).first()
    if min_key is None:
        return lit(False)
    bucket = floor(
        (col(name) - float(min_key)) / ((max_key - min_key + 1) / _KEY_RANGES)
    )
    ranges = keys.dropna().groupBy(bucket).agg(F.min(name), F.max(name)).collect()
    return expr(
        " OR ".join(f"`{name}` BETWEEN {start} AND {end}" for _, start, end in ranges)
    )
