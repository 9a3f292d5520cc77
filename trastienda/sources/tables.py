"""File-based tables with atomic commits.

Each write goes to its own folder and commits by claiming the table's next commit number. Readers see only committed
folders, so partial writes are never visible and an existing DataFrame keeps reading the same snapshot. If two
writers run concurrently, the second to commit fails. Replacing a table supersedes its earlier folders; data is
never moved or deleted, so a mistyped path cannot cause data loss.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trastienda.operators.joins import BatchKeyFilter
from trastienda.runtime import hadoop_path, matching_names

_APPEND = "append"
_PATCH = "patch"
_REPLACE = "replace"
_MAX_DELTA_COMMITS = 8


class WriteConflict(RuntimeError):
    """Another writer committed first. No data from this write is visible; rerun the job."""


class _Commit(NamedTuple):
    """Commit metadata, encoded in the name of the commit's folder."""

    number: str
    kind: str
    attempt: str
    label: str = ""

    @property
    def name(self) -> str:
        return "-".join(filter(None, self))


class VersionSplit(NamedTuple):
    """A table's rows as of a given version, and the rows appended since."""

    old: DataFrame
    new: DataFrame


class Table:
    """A versioned Parquet table that supports appends and full overwrites.

    Writes are projected and cast to ``schema``; without one, the schema is inferred from the files. A write may
    have a label, such as the name of its source batch. Each label is committed only once, so replaying a batch
    after a failure is idempotent. A write derived from the table itself passes the version it read as
    ``based_on``, and raises :class:`WriteConflict` if the table has changed since.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        key: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = key
        self._known: list[_Commit] = []

    def version(self) -> int:
        """Return the number of commits, or 0 if the table does not exist."""
        return _last_commit_number(self._commits())

    def last_label(self) -> str:
        """Return the label of the latest labeled commit, or an empty string."""
        return next(
            (commit.label for commit in reversed(self._commits()) if commit.label), ""
        )

    def folders(self) -> list[str]:
        """Return the active data folders, for external readers. Patches must be compacted first."""
        active_commits = _active_commits(self._commits())
        if any(commit.kind == _PATCH for commit in active_commits):
            raise ValueError(
                f"Some rows in the folders of {self._path} are superseded; compact the table first."
            )
        return [self._folder(commit) for commit in active_commits]

    def read(self, before: str | None = None) -> DataFrame:
        """Read the committed rows. With ``before``, read the snapshot preceding the commit with that label."""
        return self._rows(
            _active_commits(
                list(takewhile(lambda commit: commit.label != before, self._commits()))
            )
        )

    def split_at(self, version: int) -> VersionSplit | None:
        """Return the rows as of ``version`` and those appended since, or None if a later commit is not an append."""
        commits = self._commits()
        later = [commit for commit in commits if int(commit.number) > version]
        if any(commit.kind != _APPEND for commit in later):
            return None
        return VersionSplit(
            self._rows(_active_commits(commits[: len(commits) - len(later)])),
            self._rows(later),
        )

    def append(
        self, df: DataFrame, label: str = "", based_on: int | None = None
    ) -> DataFrame:
        """Append ``df`` and return the rows as written."""
        return self._commit(df, _APPEND, label, based_on)

    def replace(
        self, df: DataFrame, label: str = "", based_on: int | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the rows as written."""
        return self._commit(df, _REPLACE, label, based_on)

    def patch(self, df: DataFrame, based_on: int | None = None) -> None:
        """Upsert ``df`` by ``key``. The commit contains only these rows, which are merged on read."""
        self._commit(df, _PATCH, "", based_on)
        if (
            sum(commit.kind == _PATCH for commit in _active_commits(self._commits()))
            > _MAX_DELTA_COMMITS
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite the current rows to one folder sorted by ``key``, so that lookups read few files and pages."""
        version = self.version()
        self.replace(self.read().orderBy(self._key), based_on=version)

    def renew(self, df: DataFrame) -> DataFrame:
        """Like :meth:`replace`, but append only the missing rows if the table is a subset of ``df``.

        Rerunning or resuming a job therefore leaves a single copy of its output in the table's folders.
        """
        if version := self.version():
            df = self._as_stored(df)
            current_df = self.read().select(df.columns)
            if current_df.exceptAll(df).isEmpty():
                return (
                    current_df
                    if df.count() == current_df.count()
                    else self._complete(df, current_df, version)
                )
        return self.replace(df)

    def _complete(
        self, df: DataFrame, current_df: DataFrame, version: int
    ) -> DataFrame:
        self.append(df.exceptAll(current_df), based_on=version)
        return self.read()

    def _as_stored(self, df: DataFrame) -> DataFrame:
        if self._schema is None:
            return df
        return df.to(
            StructType.fromDDL(self._schema)
            if isinstance(self._schema, str)
            else self._schema
        )

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _read_files(self, folders: list[str]) -> DataFrame:
        return self._spark.read.load(folders, "parquet", self._schema)

    def _commit(
        self, df: DataFrame, kind: str, label: str, based_on: int | None
    ) -> DataFrame:
        if not re.fullmatch(r"[\w.-]*", label, re.ASCII):
            raise ValueError(
                f"A label may hold only letters, digits, '.', '_' and '-': {label!r}"
            )
        commits = self._commits()
        if matching_commits := [
            commit for commit in commits if label and commit.label == label
        ]:
            return self._files(matching_commits)
        if based_on not in (None, _last_commit_number(commits)):
            raise WriteConflict(
                f"{self._path} has changed since version {based_on} was read."
            )

        commit = _Commit(
            _next_commit_number(commits), kind, uuid.uuid4().hex[:12], label
        )
        self._write_files(self._as_stored(df), self._folder(commit))
        self._claim(commit)
        return self._files([commit])

    def _claim(self, commit: _Commit) -> None:
        """Publish an empty marker file, named after the commit, in ``_commits/<number>``.

        A folder rename cannot overwrite an existing folder, so only one writer's marker ends up at that path.
        """
        log_dir = f"{self._path}/_commits"
        temp_dir = f"{log_dir}/draft-{commit.attempt}"
        final_dir = f"{log_dir}/{commit.number}"
        file_system, _ = hadoop_path(self._spark, log_dir)
        temp_marker, temp_path, final_path, final_marker = (
            hadoop_path(self._spark, location)[1]
            for location in (
                f"{temp_dir}/{commit.name}",
                temp_dir,
                final_dir,
                f"{final_dir}/{commit.name}",
            )
        )
        file_system.create(temp_marker, False).close()
        if not (
            file_system.rename(temp_path, final_path)
            and file_system.exists(final_marker)
        ):
            raise WriteConflict(
                f"Another writer has committed version {int(commit.number)} of {self._path}."
            )

    def _commits(self) -> list[_Commit]:
        """Return all commits. They are immutable, so the listing is cached and later calls probe the next number."""
        commits = self._known
        while new_commits := self._claimed(
            _next_commit_number(commits) if commits else "[0-9]*"
        ):
            commits = commits + new_commits
        self._known = commits
        return commits

    def _claimed(self, number_glob: str) -> list[_Commit]:
        names = matching_names(
            self._spark, f"{self._path}/_commits/{number_glob}/[0-9]*"
        )
        return sorted(_Commit(*name.split("-", 3)) for name in names)

    def _folder(self, commit: _Commit) -> str:
        return f"{self._path}/{commit.name}"

    def _rows(self, commits: Sequence[_Commit]) -> DataFrame:
        df = self._files([commit for commit in commits if commit.kind != _PATCH])
        for patch_df in (
            self._files([commit]) for commit in commits if commit.kind == _PATCH
        ):
            df = patch_df.unionByName(
                df.join(patch_df.select(self._key), self._key, "left_anti")
            )
        return df

    def _files(self, commits: Sequence[_Commit]) -> DataFrame:
        df = self._read_files([self._folder(commit) for commit in commits])
        # limit(0) tells the optimiser that the relation is empty, so it can eliminate joins against it.
        return df if commits else df.limit(0)


def _active_commits(commits: Sequence[_Commit]) -> Sequence[_Commit]:
    """Return the commits from the latest overwrite onwards."""
    return commits[
        max(
            (i for i, commit in enumerate(commits) if commit.kind == _REPLACE),
            default=0,
        ) :
    ]


def _last_commit_number(commits: Sequence[_Commit]) -> int:
    return int(commits[-1].number) if commits else 0


def _next_commit_number(commits: Sequence[_Commit]) -> str:
    return f"{_last_commit_number(commits) + 1:010d}"


class _PartitionedTable(Table):
    """A table optionally partitioned by ``partition_col``. If partitioned, it supports overwrites but not appends."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_col: str | None,
    ) -> None:
        super().__init__(spark, path, schema)
        self._column = partition_col

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder, partitionBy=self._column)

    def _complete(
        self, df: DataFrame, current_df: DataFrame, version: int
    ) -> DataFrame:
        return (
            self.replace(df)
            if self._column
            else super()._complete(df, current_df, version)
        )


def save_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a job's output as table ``name`` in ``folder``, replacing any previous version, and read it back."""
    table = _PartitionedTable(
        df.sparkSession, f"{folder}/{name}", df.schema, partition_by
    )
    return table.renew(df).selectExpr(*df.columns)


class HistoryTable(Table):
    """A stream's history, sorted and periodically compacted for lookups by ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        compact_every: int = 50,
    ) -> None:
        super().__init__(spark, path, schema, key)
        self._compact_every = compact_every

    def append(
        self, df: DataFrame, label: str = "", based_on: int | None = None
    ) -> DataFrame:
        written_df = super().append(df.sortWithinPartitions(self._key), label, based_on)
        if self.version() % self._compact_every == 0:
            self.compact()
        return written_df


class KeyedTable:
    """A merge-on-read table in which a write replaces all rows for its keys and leaves other keys unchanged.

    A write stores only its own rows, so its cost scales with the change rather than the table size. Reads select
    each key's latest rows. The table is compacted every ``compact_every`` commits to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 50,
    ) -> None:
        self._changes = Table(spark, path, f"{schema}, _version int, _removed boolean")
        self._keys = list(keys)
        self._compact_every = compact_every

    def last_label(self) -> str:
        return self._changes.last_label()

    def read(
        self, only: BatchKeyFilter | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the current rows. ``only`` must filter on a column whose value never changes for a given key."""
        changes = self._changes.read(before)
        return self._newest(only.select_from(changes) if only else changes).drop(
            "_version", "_removed"
        )

    def upsert(self, df: DataFrame, label: str = "", removed: str = "false") -> None:
        """Upsert ``df``. Rows matching the SQL condition ``removed`` are tombstones that delete their key."""
        version = self._changes.version() + 1
        self._changes.append(
            df.selectExpr("*", f"{version} AS _version", f"{removed} AS _removed"),
            label,
        )
        if version % self._compact_every == 0:
            self._changes.replace(
                self._newest(self._changes.read()).orderBy(*self._keys)
            )

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``."""
        self._changes.replace(
            df.selectExpr("*", "0 AS _version", "false AS _removed"), label
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("_version"))
        )
        return (
            changes.withColumn("_age", version_rank)
            .filter("_age = 1 AND NOT _removed")
            .drop("_age")
        )
