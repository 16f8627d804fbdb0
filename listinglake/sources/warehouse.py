"""The bronze, silver and gold layers, stored as Parquet directories under one location.

Bronze and silver are append-only history tables, and gold reports are versioned. Rows that fail to
load go to separate quarantine tables. A warehouse assumes a single writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from listinglake.schemas import (
    BRONZE,
    GOLD,
    QUARANTINE,
    SILVER,
    TABLES,
    get_listing_key_column,
)
from listinglake.session import configure, run_concurrently
from listinglake.sources.history_table import HistoryTable
from listinglake.sources.storage import StoragePath, new_output_path, write_parquet
from listinglake.sources.versions import VersionedTable

LAYERS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}
LAYER_BY_TABLE = {table: layer for layer, tables in LAYERS.items() for table in tables}
HISTORY_TABLES = (*BRONZE, *SILVER)
TABLE_METADATA_FILE = "_table.json"


class Warehouse:
    """Manages the tables under ``location``, which defaults to a new path on shared storage."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = configure(spark)
        self.location = str(location or new_output_path(spark, "warehouse")).rstrip("/")
        self._root = StoragePath(spark, self.location)

    @classmethod
    def copy_of(
        cls,
        spark: SparkSession,
        data_dir: str,
        tables: Iterable[str] = HISTORY_TABLES,
        location: str | None = None,
    ) -> Warehouse:
        """Create a warehouse with shallow clones of ``tables`` from ``data_dir``.

        The source files are read in place and never modified, so the cost of cloning does not
        depend on the amount of history. New rows are written under the new warehouse's location.
        """
        warehouse = cls(spark, location)
        warehouse.create_tables(dict.fromkeys(tables, str(data_dir)))
        return warehouse

    def create_tables(self, source_dirs: Mapping[str, str] | None = None) -> None:
        """Create any missing tables. ``source_dirs`` maps tables to directories to clone from."""

        def create_if_missing(table: str) -> None:
            metadata_file = self._folder(table) / TABLE_METADATA_FILE
            if not metadata_file.exists():
                source_dir = (source_dirs or {}).get(table)
                schema = TABLES[table].jsonValue()
                metadata_file.create(
                    json.dumps({"schema": schema, "inherits": source_dir})
                )

        run_concurrently(self.spark, create_if_missing, LAYER_BY_TABLE)

    def tables(self) -> dict[str, str]:
        """Return a mapping of table name to layer for the tables found in storage."""
        layer_table_pairs = (
            match.path.split("/")[-3:-1]
            for match in self._root.glob(f"*/*/{TABLE_METADATA_FILE}")
        )
        return {table: layer for layer, table in layer_table_pairs}

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table in any layer."""
        return (self.report(table) if table in GOLD else self.history(table)).read()

    def find(self, table: str) -> DataFrame:
        """Read a warehouse table, falling back to ``<table>.parquet`` in the warehouse root."""
        if (
            table in LAYER_BY_TABLE
            and (self._folder(table) / TABLE_METADATA_FILE).exists()
        ):
            return self.read(table)
        return self.spark.read.schema(TABLES[table]).parquet(
            f"{self.location}/{table}.parquet"
        )

    def history(self, table: str) -> HistoryTable:
        """Return the ``HistoryTable`` for a bronze or silver table."""
        source_dir = self._describe(table)["inherits"]
        inherited_df = (
            Warehouse(self.spark, source_dir).find(table) if source_dir else None
        )
        return HistoryTable(
            self._folder(table),
            TABLES[table],
            get_listing_key_column(table),
            inherited_df,
        )

    def report(self, table: str) -> VersionedTable:
        """Return the ``VersionedTable`` for a gold report."""
        self._describe(table)
        return VersionedTable(self.spark, self._folder(table).path, GOLD[table])

    def quarantine(self, table: str, rejected_df: DataFrame) -> int:
        """Append rejected rows and their reasons to a quarantine table, skipping existing rows."""
        rejected_df = rejected_df.select(
            struct(*QUARANTINE[table].names).alias("entry")
        )
        existing_df = self.quarantined(table).selectExpr("struct(*) AS entry")
        new_df = (
            rejected_df.join(existing_df, "entry", "left_anti")
            .select("entry.*")
            .hint("rebalance")
        )
        return write_parquet(
            new_df, f"{self.location}/quarantine/{table}", mode="append"
        )

    def quarantined(self, table: str) -> DataFrame:
        """Read all rows of a quarantine table."""
        quarantine_dir = self._root / f"quarantine/{table}"
        quarantine_dir.make_folder()
        return self.spark.read.schema(QUARANTINE[table]).parquet(quarantine_dir.path)

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run Spark SQL with the tables as temp views. ``:name`` parameters are bound as values."""
        for table, df in run_concurrently(self.spark, self.read, self.tables()).items():
            df.createOrReplaceTempView(table)
        return self.spark.sql(statement, args=dict(parameters or {}))

    def scalar(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> Any:
        """Run a statement and return the first value of its first row, or None if it is empty."""
        row = self.sql(statement, parameters).first()
        return None if row is None else row[0]

    def _folder(self, table: str) -> StoragePath:
        return self._root / f"{LAYER_BY_TABLE[table]}/{table}"

    def _describe(self, table: str) -> dict[str, Any]:
        metadata_file = self._folder(table) / TABLE_METADATA_FILE
        if not metadata_file.exists():
            raise FileNotFoundError(
                f"{self.location} has no table {table}; create the tables."
            )
        return json.loads(metadata_file.read_text())
