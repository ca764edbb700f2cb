"""Parquet table sinks that write each micro-batch exactly once.

Spark's file sink cannot be used inside ``foreachBatch`` and cannot update rows. These tables support both, and
they neither overwrite data nor rely on atomic renames, so they suit object stores. Like the file sink, a table is
tied to one checkpoint: batch IDs that are already committed are skipped.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Container, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.operators.ranking import top_n_per_group
from sluiceway.storage import Location, PathLike

COMPACT_AFTER_BATCHES = 16

# A compaction commit has the kind "since<N>" and supersedes all earlier commits with a batch ID of N or higher.
_ADDITION = "add"
_SNAPSHOT = "all"
_MERGER = "since"
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class _Commit(NamedTuple):
    """A completed write. ``name`` is used for both its data folder and its commit marker."""

    batch_id: int
    kind: str
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.batch_id}-{self.kind}-{self.attempt}"

    @classmethod
    def parse(cls, name: str) -> _Commit:
        batch_id, kind, attempt = name.split("-")
        return cls(int(batch_id), kind, attempt)


class BatchTable:
    """A table stored as one folder per commit.

    A write becomes visible when an empty commit marker is created after its data, so readers never see partial
    output from a failed attempt. ``append`` and ``replace`` can be passed directly to ``foreachBatch``.
    """

    def __init__(
        self, spark: SparkSession, folder: PathLike, schema: StructType | None = None
    ) -> None:
        self.schema = schema
        self._spark = spark
        self._folder = Location(spark, folder)
        self._markers = self._folder / "_commits"
        self._own_commits: list[_Commit] = []

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's rows, unless an earlier attempt already committed them, and return the stored rows."""
        return self._write(rows, batch_id, _ADDITION)

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Commit ``rows`` as a full snapshot of the table as of ``batch_id``, and return the stored rows."""
        self._remove_superseded(batch_id)
        return self._write(rows, batch_id, _SNAPSHOT)

    def compact(self, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Merge the most recent commits using ``combine`` once the commit count exceeds ``COMPACT_AFTER_BATCHES``.

        An older commit is skipped while it is larger than all later commits combined. Small batches therefore never
        rewrite a large table, and each row is rewritten a logarithmic number of times.
        """
        commits = self._visible(before=batch_id + 1)
        if len(commits) <= COMPACT_AFTER_BATCHES:
            return
        sizes = [(self._folder / commit.name).size() for commit in commits]
        start_index = next(
            (i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])), None
        )
        if start_index is not None:
            self._remove_superseded(batch_id)
            kind = (
                f"{_MERGER}{commits[start_index - 1].batch_id + 1}"
                if start_index
                else _SNAPSHOT
            )
            self._write(combine(self._load(commits[start_index:])), batch_id, kind)

    def replace_value(self, value: object, batch_id: int) -> None:
        """Commit a small JSON value as the snapshot as of ``batch_id``, without running a Spark job."""
        self._remove_superseded(batch_id)
        if not self._attempts(batch_id, _SNAPSHOT):
            self._commit(
                batch_id, _SNAPSHOT, lambda file: file.write_text(json.dumps(value))
            )

    def value_before(self, batch_id: int) -> Any:
        """Return the last JSON value committed before ``batch_id``, or None if there is none."""
        commits = self._visible(before=batch_id)
        return (
            json.loads((self._folder / commits[0].name).read_text())
            if commits
            else None
        )

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        commits = self._visible()
        if not commits and self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self._folder} yet")
        return (
            self._load(commits)
            if commits
            else self._spark.createDataFrame([], self.schema)
        )

    def read_before(
        self, batch_id: int, only: Container[int] | None = None
    ) -> DataFrame | None:
        """Read the table as it was before ``batch_id``, even when that batch is being retried.

        ``only`` restricts the result to commits from the given batch IDs. Returns None if no commits match.
        """
        commits = [
            commit
            for commit in self._visible(before=batch_id)
            if only is None or commit.batch_id in only
        ]
        return self._load(commits) if commits else None

    def retain(self, batch_ids: Container[int]) -> None:
        """Delete the commits written by this instance, except those of ``batch_ids``."""
        self._remove_own(lambda commit: commit.batch_id not in batch_ids)

    def _write(self, rows: DataFrame, batch_id: int, kind: str) -> DataFrame:
        self.schema = rows.schema
        commits = self._attempts(batch_id, kind)
        if commits:
            # Spark fails a micro-batch unless its stateful operators have run, so the rows are still computed.
            rows.write.format("noop").mode("append").save()
        else:
            writer = rows.write.options(**_NO_SUCCESS_FILE)
            commits = [
                self._commit(batch_id, kind, lambda folder: writer.parquet(str(folder)))
            ]
        return self._load(commits[:1])

    def _attempts(self, batch_id: int, kind: str) -> list[_Commit]:
        return [
            _Commit.parse(name) for name in self._markers.names(f"{batch_id}-{kind}-*")
        ]

    def _commit(
        self, batch_id: int, kind: str, write_fn: Callable[[Location], None]
    ) -> _Commit:
        commit = _Commit(batch_id, kind, uuid.uuid4().hex)
        write_fn(self._folder / commit.name)
        (self._markers / commit.name).make_empty_file()
        self._own_commits.append(commit)
        return commit

    def _visible(self, before: int | None = None) -> list[_Commit]:
        """Return the commits that have not been superseded, keeping one attempt per batch ID and kind."""
        visible: dict[tuple[int, str], _Commit] = {}
        for commit in sorted(map(_Commit.parse, self._markers.names())):
            commit_key = (commit.batch_id, commit.kind)
            if commit_key in visible or (
                before is not None and commit.batch_id >= before
            ):
                continue
            if commit.kind == _SNAPSHOT:
                visible.clear()
            elif commit.kind.startswith(_MERGER):
                start_batch_id = int(commit.kind.removeprefix(_MERGER))
                visible = {
                    key: older
                    for key, older in visible.items()
                    if older.batch_id < start_batch_id
                }
            visible[commit_key] = commit
        return list(visible.values())

    def _load(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = (
            self._spark.read
            if self.schema is None
            else self._spark.read.schema(self.schema)
        )
        return reader.parquet(*[str(self._folder / commit.name) for commit in commits])

    def _remove_superseded(self, batch_id: int) -> None:
        """Delete the superseded commits written by this instance, keeping any that a retry of this batch needs."""
        required_commits = self._visible(before=batch_id) if self._own_commits else []
        self._remove_own(
            lambda commit: commit.batch_id < batch_id and commit not in required_commits
        )

    def _remove_own(self, should_remove: Callable[[_Commit], bool]) -> None:
        for commit in list(filter(should_remove, self._own_commits)):
            self._own_commits.remove(commit)
            (self._markers / commit.name).remove()
            (self._folder / commit.name).remove()


class NamedTables:
    """A sink that appends one stream's outputs to multiple tables, each with its own schema and subfolder."""

    def __init__(self, spark: SparkSession, folder: PathLike) -> None:
        self._folder = Location(spark, folder)
        self._tables: dict[str, BatchTable] = {}

    def __getitem__(self, name: str) -> BatchTable:
        if name not in self._tables:
            self._tables[name] = BatchTable(self._folder.spark, self._folder / name)
        return self._tables[name]

    def append(self, outputs: Mapping[str, DataFrame], batch_id: int) -> None:
        for name, df in outputs.items():
            self[name].append(df, batch_id)


class MergedTable:
    """A merge-on-read table with one row per key, where ``combine`` merges a key's existing and new rows.

    A batch writes only the keys that it changes, so its cost does not grow with the table. Reads merge the
    uncompacted batches, and writes periodically compact the recent ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._table = BatchTable(spark, folder)
        self._combine = combine

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Insert new keys and update existing ones."""
        self._table.append(self._combine(rows), batch_id)
        self._table.compact(batch_id, self._combine)

    def read(self) -> DataFrame:
        return self._combine(self._table.read())


class UpsertTable:
    """A table with a declared schema and last-write-wins upserts by key.

    This is the sink for queries in ``update`` output mode. It uses merge-on-read, like :class:`MergedTable`.
    """

    def __init__(
        self, spark: SparkSession, folder: PathLike, schema: str, keys: Sequence[str]
    ) -> None:
        self.schema = StructType.fromDDL(schema)
        self._keys = keys
        self._table = BatchTable(
            spark, folder, StructType.fromDDL(f"{schema}, _batch_id bigint")
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, which must be unique by key. Columns are matched to the declared schema by name."""
        self._table.append(
            rows.to(self.schema).withColumn(
                "_batch_id", F.lit(batch_id).cast("bigint")
            ),
            batch_id,
        )
        self._table.compact(batch_id, self._newest)

    def read(self) -> DataFrame:
        return self._newest(self._table.read()).drop("_batch_id")

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            versions_df, self._keys, [F.desc("_batch_id")], 1, place=None
        )
