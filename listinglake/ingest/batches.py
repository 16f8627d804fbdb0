"""Ingestion batches, validated once and staged for repeated reads during a warehouse load."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set, count

from listinglake.functions.dates import scrape_date
from listinglake.session import task_count
from listinglake.sources.history_table import HistoryTable
from listinglake.sources.storage import stage_with_metrics
from listinglake.sources.warehouse import Warehouse

# Maximum batch size for broadcasting scrape timestamps (8 bytes each) to filter a scan.
BROADCAST_ROWS = 2_000_000
RECORDS_PER_TASK = 10_000


class Batch(NamedTuple):
    """Staged rows and their distinct scrape dates. Rows that failed validation have a ``reason``."""

    checked: DataFrame
    size: int
    failed: int
    dates: list[date]

    @classmethod
    def of(cls, validated_df: DataFrame) -> Batch:
        """Materialize a batch from a DataFrame with ``scraped_at`` and ``reason`` columns."""
        staged_df, metrics = stage_with_metrics(
            validated_df,
            size=count("*"),
            failed=count("reason"),
            dates=collect_set(scrape_date()),
        )
        return cls(staged_df, **metrics)

    @property
    def tasks(self) -> int:
        """The number of tasks to use when writing the batch's output."""
        return task_count(self.checked.sparkSession, self.size, RECORDS_PER_TASK)

    @property
    def records(self) -> DataFrame:
        """The rows that passed validation."""
        return self.checked.filter("reason IS NULL").drop("reason")

    def overlap(self, table: HistoryTable) -> DataFrame:
        """Return existing rows the batch could duplicate, to avoid shuffling the full history."""
        existing_df = table.read(self.dates)
        if self.size > BROADCAST_ROWS:
            return existing_df
        timestamps_df = broadcast(self.checked.select("scraped_at"))
        return existing_df.join(timestamps_df, "scraped_at", "left_semi")


def quarantine_invalid_rows(
    warehouse: Warehouse, validated_df: DataFrame, quarantine_table: str
) -> Batch:
    """Materialize ``validated_df`` once and quarantine the rows with a non-null ``reason``."""
    batch = Batch.of(validated_df)
    if batch.failed:
        warehouse.quarantine(
            quarantine_table, batch.checked.filter("reason IS NOT NULL")
        )
    return batch
