"""Track silver row counts from the last load to detect missing rows without parsing bronze."""

from __future__ import annotations

import json
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from listinglake.schemas import SILVER
from listinglake.session import run_concurrently
from listinglake.sources.storage import StoragePath
from listinglake.sources.warehouse import Warehouse

# Initial watermark, lower than every bronze row ID, including those of inherited rows.
NOTHING_PROMOTED = -1


class Ledger(NamedTuple):
    """The promotion high-water mark (``bronze_id``) and silver row counts per table and ISO date."""

    bronze_id: int
    rows: dict[str, dict[str, int]]

    @classmethod
    def read(cls, warehouse: Warehouse) -> Ledger | None:
        """Read the warehouse's ledger, or return None if it is missing or partially written."""
        ledger_path = _file(warehouse)
        try:
            return (
                cls(**json.loads(ledger_path.read_text()))
                if ledger_path.exists()
                else None
            )
        except json.JSONDecodeError:
            return None

    @classmethod
    def write(cls, warehouse: Warehouse, bronze_id: int) -> None:
        """Save the current silver row counts after bronze is promoted up to ``bronze_id``."""
        cls(bronze_id, _count_rows(warehouse))._save(warehouse)

    @classmethod
    def note_new_dates(cls, warehouse: Warehouse) -> None:
        """Record row counts for newly loaded dates without advancing the bronze watermark."""
        previous_ledger = cls.read(warehouse) or cls(NOTHING_PROMOTED, {})
        current_counts = _count_rows(warehouse).items()
        merged_counts = {
            table: counts | previous_ledger.rows.get(table, {})
            for table, counts in current_counts
        }
        previous_ledger._replace(rows=merged_counts)._save(warehouse)

    def changed_dates(self, warehouse: Warehouse) -> set[date]:
        """Return the dates for which any silver table's row count differs from the ledger."""
        return {
            date.fromisoformat(day)
            for table, counts in _count_rows(warehouse).items()
            for day, _ in counts.items() ^ self.rows.get(table, {}).items()
        }

    def _save(self, warehouse: Warehouse) -> None:
        _file(warehouse).create(json.dumps(self._asdict()), overwrite=True)


def _count_rows(warehouse: Warehouse) -> dict[str, dict[str, int]]:
    def read_scrape_dates(table: str) -> DataFrame:
        return warehouse.history(table).scrape_dates().withColumn("table", lit(table))

    all_dates = reduce(
        DataFrame.union,
        run_concurrently(warehouse.spark, read_scrape_dates, SILVER).values(),
    )
    counts: dict[str, dict[str, int]] = {table: {} for table in SILVER}
    for table, day, row_count in (
        all_dates.groupBy("table", "scrape_date").count().collect()
    ):
        counts[table][day.isoformat()] = row_count
    return counts


def _file(warehouse: Warehouse) -> StoragePath:
    return StoragePath(warehouse.spark, f"{warehouse.location}/silver/_ledger.json")
