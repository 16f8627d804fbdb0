"""Versioned outputs, where each overwrite or upsert writes a new version directory.

A version is visible only once its commit marker exists, so readers never see partial writes and a
failed write leaves earlier versions readable. This module deletes nothing: ``superseded`` lists
the paths a retention job can remove. Each output assumes a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listinglake.operators.grouping import get_latest_per_key
from listinglake.sources.literals import create_literal_df
from listinglake.sources.storage import StoragePath, write_parquet

COMMIT_MARKER = "_COMMITTED"
WHOLE, CHANGES = "whole", "changes"
# After this many delta versions, the next write compacts to a full version to keep reads fast.
COMPACT_AFTER = 24


class Version(NamedTuple):
    number: int
    kind: str
    path: str


class VersionStore:
    """Manages the numbered versions in a directory, independent of file format."""

    def __init__(self, spark: SparkSession, location: str):
        self.folder = StoragePath(spark, location)

    def committed(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        versions = []
        for marker in self.folder.glob(f"*/{COMMIT_MARKER}"):
            path = marker.path.removesuffix(f"/{COMMIT_MARKER}")
            version_number, kind, _attempt_id = path.rsplit("/", 1)[-1].split("-")
            versions.append(Version(int(version_number), kind, path))
        return versions

    def live(self, before: int | None = None) -> list[Version]:
        """Return the latest full version and all subsequent deltas.

        If ``before`` is given, only versions with a lower number are considered.
        """
        versions = [v for v in self.committed() if before is None or v.number < before]
        base_index = max(
            (i for i, v in enumerate(versions) if v.kind == WHOLE), default=0
        )
        return versions[base_index:]

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(
                f"Nothing has been written to {self.folder.path} yet."
            )
        return versions[-1].path

    def superseded(self) -> list[str]:
        """Return the version paths no longer needed by readers or by a retry of the last write."""
        versions = self.committed()
        retained_versions = self.live(before=versions[-1].number) if versions else []
        return [
            version.path
            for version in versions[:-1]
            if version not in retained_versions
        ]

    @contextmanager
    def writing(
        self, version_number: int | None = None, kind: str = WHOLE
    ) -> Iterator[str]:
        """Yield the path of a new version and commit it if the block succeeds."""
        if version_number is None:
            version_number = (
                max((version.number for version in self.committed()), default=-1) + 1
            )
        version_dir = (
            self.folder / f"{version_number:012d}-{kind}-{uuid.uuid4().hex[:8]}"
        )
        yield version_dir.path
        (version_dir / COMMIT_MARKER).create()


class VersionedTable:
    """A merge-on-read Parquet table that supports full overwrites and incremental upserts.

    Without a ``key``, an upsert is a plain append. Streams pass the batch ID as ``version`` when
    writing and as ``before`` when reading, so a replayed batch sees the same state and its writes
    are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.versions = VersionStore(spark, location)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in the ``among`` DataFrame."""
        dfs = self._frames(self.versions.live(before))
        return self._merge(
            dfs or [create_literal_df(self.spark, [], self.schema)], among
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        return self._write(rows, version, WHOLE)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or replace ``rows`` by key. The input must have at most one row per key."""
        live_versions = self.versions.live()
        if len(live_versions) > COMPACT_AFTER:
            self.replace(
                self._merge([*self._frames(live_versions), rows.to(self.schema)]),
                version,
            )
        else:
            self._write(rows, version, CHANGES)

    def _write(self, rows: DataFrame, version: int | None, kind: str) -> int:
        if version is not None and any(
            v.number >= version for v in self.versions.committed()
        ):
            return 0
        with self.versions.writing(version, kind) as path:
            return write_parquet(rows.to(self.schema), path)

    def _frames(self, versions: Sequence[Version]) -> list[DataFrame]:
        return [self.spark.read.schema(self.schema).parquet(v.path) for v in versions]

    def _merge(
        self, dfs: Sequence[DataFrame], among: DataFrame | None = None
    ) -> DataFrame:
        versioned_dfs = [
            df.selectExpr("*", f"{i} AS _version") for i, df in enumerate(dfs)
        ]
        merged_df = reduce(DataFrame.unionByName, versioned_dfs)
        if among is not None:
            merged_df = merged_df.join(among, among.columns, "left_semi")
        if self.key and len(dfs) > 1:
            merged_df = get_latest_per_key(merged_df, self.key, "_version")
        return merged_df.select(self.schema.names)


def publish(rows: DataFrame, location: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as a new full version at ``location`` and read them back."""
    with VersionStore(rows.sparkSession, location).writing() as path:
        rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest version published at ``location``."""
    return spark.read.parquet(VersionStore(spark, location).latest())
