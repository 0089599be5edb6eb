"""Output tables with atomic commits.

A table is a directory of numbered commits, such as ``00000003-upsert-batch7``. A commit becomes visible
once Spark writes its ``_SUCCESS`` marker, so readers never see partial writes and an interrupted job
leaves the previous version readable. Files are never overwritten or deleted. Assumes a single writer.

Compaction is size-based. Once enough commits accumulate, the latest are merged into one, including older
commits only if they are no larger than the newer ones combined. Append-only tables are never rewritten.
"""

import json
from collections.abc import Sequence
from functools import partial
from itertools import batched, starmap
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import StructType

from marketloom.operators.common.joins import null_safe_join, union_all
from marketloom.runtime import (
    create_local_dataframe,
    run_concurrently,
    new_scratch_path,
)
from marketloom.sources.paths import list_dir, exists, get_size_in_bytes

CHANGES_BEFORE_REWRITE = 16

# Marks tombstones in a compacted commit: key-only rows that delete matching rows from earlier commits.
_TOMBSTONE_COLUMN = "_gone"


class _Commit(NamedTuple):
    """A single write to a table.

    ``label`` holds the caller's idempotency key, the file format for a ``full`` snapshot, or the number of the
    first commit covered by a compacted (``folded``) commit.
    """

    number: str
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return "-".join(self)

    @property
    def first_number(self) -> str:
        return self.label if self.kind == "folded" else self.number

    @property
    def only_adds(self) -> bool:
        return self.kind in ("full", "append")


class StoredTable:
    """A merge-on-read table with idempotent writes: a write whose ``label`` is already committed is skipped."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self._known_finished: set[_Commit] = set()

    def exists(self) -> bool:
        return bool(self._current())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._labelled(label) is not None

    def read(self) -> DataFrame:
        """Read the latest snapshot with later commits applied. A missing table reads as empty if a schema is set."""
        commits = self._current()
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(f"no table is stored at {self.path}")
            return create_local_dataframe(self.spark, [], self.schema)
        return self._surviving_rows(commits)

    def rows_of(self, label: str) -> DataFrame:
        """Return the rows written or deleted by the completed commit with this label."""
        return self._rows(self._labelled(label))

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and read the new snapshot back."""
        return self._rows(self._write("full", df, self.file_format))

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df`` to the table."""
        self._apply("append", df, label)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, replacing rows with matching keys and inserting the rest."""
        self._apply("upsert", df, label)

    def delete(self, df: DataFrame, label: str) -> None:
        """Delete the rows whose keys appear in ``df``."""
        self._apply("delete", df if self.exists() else df.limit(0), label)

    def _apply(self, kind: str, df: DataFrame, label: str) -> None:
        if kind != "append" and not self.key:
            raise ValueError(f"{kind} needs a table with a key")
        if self.has(label):
            return
        self._write(kind, self._with_key_marked(df), quote(label, safe=""))
        commits = self._current()
        if sum(not commit.only_adds for commit in commits) > CHANGES_BEFORE_REWRITE:
            self._fold_newest(commits)

    def _fold_newest(self, commits: list[_Commit]) -> None:
        sizes = [
            get_size_in_bytes(self.spark, f"{self.path}/{commit.folder}")
            for commit in commits
        ]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        commits_to_compact = commits[next(start_indices, -2) :]
        if commits_to_compact == commits:
            self.replace(self.read())
            return
        tombstones = self._replaced_keys(commits_to_compact).select(
            *self.key, lit(True).alias(_TOMBSTONE_COLUMN)
        )
        compacted_df = self._surviving_rows(commits_to_compact).unionByName(
            tombstones, allowMissingColumns=True
        )
        self._write(
            "folded",
            self._with_key_marked(compacted_df),
            commits_to_compact[0].first_number,
        )

    def _with_key_marked(self, df: DataFrame) -> DataFrame:
        """Tag key columns in the schema metadata so readers only need the table name."""
        for name in self.key:
            df = df.withMetadata(name, {"is_key": True})
        return df

    def _replaced_keys(self, commits: list[_Commit]) -> DataFrame:
        """Return each upserted or deleted key, with the latest commit number to do so as ``_last_change``."""
        key_dfs = []
        for commit in (commit for commit in commits if not commit.only_adds):
            df = (
                self._rows(commit).filter(_TOMBSTONE_COLUMN)
                if commit.kind == "folded"
                else self._rows(commit)
            )
            key = self.key or [
                field.name for field in df.schema if field.metadata.get("is_key")
            ]
            key_dfs.append(
                df.select(*key, lit(int(commit.number)).alias("_last_change"))
            )
        return (
            union_all(key_dfs)
            .groupBy(key)
            .agg(F.max("_last_change").alias("_last_change"))
        )

    def _surviving_rows(self, commits: list[_Commit]) -> DataFrame:
        """Merge ``commits`` with at most one join, dropping rows superseded by a later upsert or delete."""

        def read_added_rows(commit: _Commit) -> DataFrame:
            df = (
                self._rows(commit).limit(0)
                if commit.kind == "delete"
                else self._rows(commit)
            )
            return (
                df.filter(col(_TOMBSTONE_COLUMN).isNull()).drop(_TOMBSTONE_COLUMN)
                if commit.kind == "folded"
                else df
            )

        if all(commit.only_adds for commit in commits[1:]):
            # Spark can only read multiple directories in one scan if they are unpartitioned.
            commit_batches = batched(
                commits[1:], 1 if self.partition_by else len(commits)
            )
            return union_all(
                [read_added_rows(commits[0]), *starmap(self._rows, commit_batches)]
            )
        added_df = union_all(
            read_added_rows(commit).withColumn("_change", lit(int(commit.number)))
            for commit in commits
        )
        replaced_keys = self._replaced_keys(commits[1:])
        joined_df = null_safe_join(
            added_df, replaced_keys, replaced_keys.columns[:-1], "left"
        )
        return joined_df.filter(col("_change") >= zeroifnull("_last_change")).select(
            added_df.columns[:-1]
        )

    def _write(self, kind: str, df: DataFrame, label: str) -> _Commit:
        attempts = self._attempts()
        commit = _Commit(
            f"{int(attempts[-1].number) + 1 if attempts else 1:08d}", kind, label
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(
            f"{self.path}/{commit.folder}",
            self.file_format,
            partitionBy=self.partition_by or None,
        )
        return commit

    def _rows(self, commit: _Commit, *same_kind_commits: _Commit) -> DataFrame:
        file_format = commit.label if commit.kind == "full" else self.file_format
        schema = self.schema
        if schema and commit.kind == "folded":
            schema = StructType(list(schema)).add(_TOMBSTONE_COLUMN, "boolean")
        paths = [f"{self.path}/{c.folder}" for c in (commit, *same_kind_commits)]
        df = self.spark.read.load(paths, file_format, schema)
        return df.select(schema.names) if schema and self.partition_by else df

    def _attempts(self) -> list[_Commit]:
        return [
            _Commit(*name.split("-", 2))
            for name in list_dir(self.spark, self.path)
            if name[0].isdigit()
        ]

    def _finished(self, commit: _Commit) -> bool:
        if commit not in self._known_finished and exists(
            self.spark, f"{self.path}/{commit.folder}/_SUCCESS"
        ):
            self._known_finished.add(commit)
        return commit in self._known_finished

    def _labelled(self, label: str) -> _Commit | None:
        encoded_label = quote(label, safe="")
        attempts = (
            c
            for c in self._attempts()
            if c.kind not in ("full", "folded") and c.label == encoded_label
        )
        return next(filter(self._finished, attempts), None)

    def _current(self) -> list[_Commit]:
        commits = []
        for commit in reversed(self._attempts()):
            if (
                not commits or commit.number < commits[0].first_number
            ) and self._finished(commit):
                commits.insert(0, commit)
                if commit.kind == "full":
                    break
        return commits


class JobOutputs:
    """A job's output tables, stored in ``out_dir`` or by default in a new path under the shared directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = out_dir or new_scratch_path(spark, "outputs")

    def table(self, name: str, **table_options: Any) -> StoredTable:
        """Return the table ``name``, passing ``table_options`` to :class:`StoredTable`."""
        return StoredTable(self.spark, f"{self.folder}/{name}", **table_options)

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows. Raises ``FileNotFoundError`` if it was never published."""
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame, **table_options: Any) -> DataFrame:
        """Replace the table ``name`` with ``df`` and read it back."""
        return self.table(name, schema=df.schema, **table_options).replace(df)

    def publish_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Publish multiple tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.publish, name, df) for name, df in tables.items()]
        )

    def save_document(self, name: str, document: dict) -> None:
        """Save a small document, such as a fitted model, as JSON in a single-row table."""
        self.publish(
            name,
            create_local_dataframe(
                self.spark, [(json.dumps(document),)], "document string"
            ),
        )

    def load_document(self, name: str) -> dict:
        """Load a document saved by :meth:`save_document`."""
        return json.loads(self.read(name).first().document)
