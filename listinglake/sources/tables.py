"""Read warehouse tables or standalone ``<name>.parquet`` datasets from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglake.schemas import TABLES
from listinglake.sources.literals import create_literal_df
from listinglake.sources.storage import StoragePath
from listinglake.sources.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return Warehouse(spark, data_dir).find(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional input table, returning an empty DataFrame if it does not exist."""
    if StoragePath(spark, f"{data_dir}/{name}.parquet").exists():
        return read_table(spark, data_dir, name)
    return create_literal_df(spark, [], TABLES[name])


def spread(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Repartition a scan with too few partitions so that downstream parsing uses every core.

    A table with at least one partition per core is returned without a shuffle. If ``df`` was
    derived from a scan through a join, pass the original scan as ``source_df``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if source_df is None else source_df).rdd.getNumPartitions()
    return df if num_partitions >= parallelism else df.repartition(parallelism)
