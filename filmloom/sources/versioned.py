"""A versioned Parquet table that stays readable during overwrites and upserts."""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from filmloom.location import Location, ManagedFolder

_CHANGES, _SNAPSHOT = "changes", "snapshot"


class _TableVersion(NamedTuple):
    version: int
    kind: str
    name: str


class VersionedTable:
    """A table whose versions are Parquet directories, each a full snapshot or a delta of new and updated rows.

    A version is visible only once it is marked as published, so readers never see partial writes. Writes are
    idempotent: rewriting a version, as a restarted stream does, creates no duplicates. Concurrent writers
    are not supported. Without `keys`, deltas are append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        compact_every: int = 32,
    ):
        self._spark = spark
        self._folder = folder
        self._keys = list(keys)
        self._compact_every = compact_every
        self._written: list[tuple[int, ManagedFolder]] = []
        self._schema: StructType | None = None

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest published version (below `before`, if given), or None if there is none."""
        return max((commit.version for commit in self._published(before)), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before`."""
        snapshot, deltas = self._live_parts(before)
        if not deltas:
            if snapshot is None:
                raise FileNotFoundError(
                    f"No version has been published in {self._folder}"
                )
            return self._load(snapshot)
        updates_df = self._newest_rows(deltas)
        if snapshot is None:
            return updates_df
        snapshot_df = self._load(snapshot)
        if self._keys:
            snapshot_df = snapshot_df.join(
                self._load(*deltas).select(*self._keys), self._keys, "anti"
            )
        return snapshot_df.unionByName(updates_df)

    def replace(
        self,
        df: DataFrame,
        version: int,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Publish `df` as a full snapshot unless `validate` raises, and return the written rows."""
        previous_snapshot, _ = self._live_parts(version)
        written_df = self._publish(df, version, _SNAPSHOT, validate)
        if previous_snapshot:
            self._remove_own_versions(before=previous_snapshot.version)
        return written_df

    def upsert(
        self,
        df: DataFrame,
        version: int,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Publish new and updated rows (one per key) unless `validate` raises, and return the written rows.

        Only the delta is written. Deltas are compacted into a new snapshot every `compact_every` versions.
        """
        written_df = self._publish(df, version, _CHANGES, validate)
        _, deltas = self._live_parts(version + 1)
        if len(deltas) >= self._compact_every:
            self.replace(self.read(before=version + 1), version)
        return written_df

    def _publish(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        name = f"{version:09d}-{kind}-{uuid.uuid4().hex}"
        path = f"{self._folder}/{name}"
        self._written.append((version, ManagedFolder(self._spark, path)))
        df.write.parquet(path, mode="append")
        written_df = self._spark.read.schema(df.schema).parquet(path)
        if validate:
            validate(written_df)
        self._written.append(
            (version, ManagedFolder(self._spark, f"{self._folder}/_published/{name}"))
        )
        self._schema = df.schema
        return written_df

    def _published(self, before: int | None) -> list[_TableVersion]:
        """List one commit per version, oldest first. A snapshot supersedes a delta with the same version."""
        commits = {}
        for name in sorted(Location(self._spark, f"{self._folder}/_published").names()):
            version, kind, _ = name.split("-")
            commits[int(version)] = _TableVersion(int(version), kind, name)
        return [
            commit
            for commit in commits.values()
            if before is None or commit.version < before
        ]

    def _live_parts(
        self, before: int | None
    ) -> tuple[_TableVersion | None, list[_TableVersion]]:
        """Return the latest snapshot and the deltas published after it."""
        snapshot, deltas = None, []
        for commit in self._published(before):
            if commit.kind == _SNAPSHOT:
                snapshot, deltas = commit, []
            else:
                deltas.append(commit)
        return snapshot, deltas

    def _newest_rows(self, deltas: list[_TableVersion]) -> DataFrame:
        if not self._keys or len(deltas) == 1:
            return self._load(*deltas)
        delta_dfs = (
            self._load(delta).withColumn("_version", lit(delta.version))
            for delta in deltas
        )
        # Keys are unique within each version, and using a window preserves column pruning.
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("_version"))
        )
        ranked_df = reduce(DataFrame.unionByName, delta_dfs).withColumn(
            "_age", row_number
        )
        return ranked_df.filter("_age = 1").drop("_version", "_age")

    def _load(self, *commits: _TableVersion) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*(f"{self._folder}/{commit.name}" for commit in commits))

    def _remove_own_versions(self, before: int) -> None:
        """Delete this writer's versions older than the previous snapshot, which is retained for active readers."""
        for version, folder in reversed(self._written):
            if version < before:
                folder.remove()
        self._written = [
            (version, folder) for version, folder in self._written if version >= before
        ]
