"""Checkpointing and staging on shared storage, plus file operations that Spark's writers lack."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

# Paths of the tables staged in the innermost ``staging_scope``, or None outside any scope.
_STAGED_PATHS: ContextVar[list[StoragePath] | None] = ContextVar("staged", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session that names none falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="listinglake-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a job with no explicit output location."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute aggregate ``metrics`` in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return checkpoint(observed_df), observation.get


def write_parquet(
    rows: DataFrame, path: str, *partition_by: str, mode: str = "error"
) -> int:
    """Write ``rows`` as Parquet and return the row count observed during the write."""
    observed_df, observation = observe(rows, written=count("*"))
    observed_df.write.parquet(path, mode=mode, partitionBy=list(partition_by) or None)
    return observation.get["written"]


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a staging table in the shared directory and read them back.

    Unlike a checkpoint, the result supports column pruning and has size statistics, so Spark
    broadcasts it in a join when it is small enough and shuffles it otherwise.
    """
    return _write_and_read(rows, _staging_path(rows.sparkSession))


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete only the tables that ``stage`` wrote within this scope.

    DataFrames that read those tables must not be used after the scope exits.
    """
    staged_paths: list[StoragePath] = []
    token = _STAGED_PATHS.set(staged_paths)
    try:
        yield
    finally:
        _STAGED_PATHS.reset(token)
        for staged_path in staged_paths:
            fs, path = staged_path._resolve()
            fs.delete(path, True)


def stage_result(spark: SparkSession, build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build_fn`` and delete the intermediate tables it staged."""
    path = _staging_path(spark)
    with staging_scope():
        return _write_and_read(build_fn(), path)


def _staging_path(spark: SparkSession) -> str:
    path = new_output_path(spark, "staged")
    if (staged_paths := _STAGED_PATHS.get()) is not None:
        staged_paths.append(StoragePath(spark, path))
    return path


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute aggregate ``metrics`` in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return stage(observed_df), observation.get


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate ``metrics`` to ``rows``, to be collected by the next action.

    Do not shuffle afterwards: retried tasks can be double-counted in any stage but a job's last.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_cols), observation


@dataclass(frozen=True)
class StoragePath:
    """A path on any Hadoop file system, for markers and other small files."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def uri(self) -> str:
        """Return the fully qualified URI, for readers unaware of Spark's default file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def glob(self, pattern: str) -> list[StoragePath]:
        """Return the paths under this directory that match ``pattern``, in sorted order."""
        fs, path = (self / pattern)._resolve()
        matches = sorted(
            status.getPath().toString() for status in fs.globStatus(path) or []
        )
        return [StoragePath(self.spark, match) for match in matches]

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_number(self) -> int | None:
        """Return the integer stored in this file, or None if the file is missing or empty."""
        text = self.read_text() if self.exists() else ""
        return int(text) if text else None

    def create(self, text: str = "", overwrite: bool = False) -> None:
        """Write a file. If it exists and ``overwrite`` is False, raise and leave it unchanged."""
        fs, path = self._resolve()
        stream = fs.create(path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
