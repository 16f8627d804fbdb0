"""The main pipeline as five independently retryable stages that share only files and tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from listinglake.gold.reports import refresh_gold
from listinglake.ingest.bronze import BRONZE_TABLE, append_bronze
from listinglake.ingest.discovery import (
    PAGE_LIMIT,
    filter_queued_pages,
    read_queue,
    get_stored_refs,
    build_url_queue,
    write_queue,
)
from listinglake.ingest.extraction import screen_pages
from listinglake.ingest.records import screen_payloads
from listinglake.ingest.silver import promote_bronze
from listinglake.plans.run_log import logged
from listinglake.schemas import SILVER
from listinglake.sources.json_files import read_json_payloads, write_json_arrays
from listinglake.sources.storage import staging_scope
from listinglake.sources.tables import read_table, spread
from listinglake.sources.versions import VersionStore
from listinglake.sources.warehouse import Warehouse

STAGES = ("discover", "extract", "bronze", "silver", "gold")


@dataclass(frozen=True)
class StagedRun:
    """A pipeline with one method per stage. Each is safe to rerun, and logs and returns its metrics."""

    warehouse: Warehouse
    data_dir: str
    page_limit: int = PAGE_LIMIT

    @staging_scope()
    def discover(self) -> dict[str, int]:
        """Write the URL queue of new listings as JSON."""
        with logged(self.warehouse, "discover") as metrics:
            stored_refs = get_stored_refs(self.warehouse.read(BRONZE_TABLE))
            queue = build_url_queue(
                spread(self._pages("search_pages")), stored_refs, self.page_limit
            )
            metrics["links_queued"] = write_queue(queue, self._handover("queue"))
        return metrics

    @staging_scope()
    def extract(self) -> dict[str, int]:
        """Extract records from the queued pages and write them as JSON."""
        spark = self.warehouse.spark
        with logged(self.warehouse, "extract") as metrics:
            pages = self._pages("detail_pages")
            queue = read_queue(spark, self._handover("queue"))
            batch = screen_pages(
                self.warehouse, spread(filter_queued_pages(pages, queue), pages)
            )
            with VersionStore(spark, self._handover("records")).writing() as path:
                metrics["records"] = write_json_arrays(batch.records, path)
        return metrics

    @staging_scope()
    def bronze(self) -> dict[str, int]:
        """Validate the records against their schema and append the new, valid ones to bronze."""
        spark = self.warehouse.spark
        with logged(self.warehouse, "bronze") as metrics:
            payloads = read_json_payloads(
                spark, VersionStore(spark, self._handover("records")).latest()
            )
            batch = screen_payloads(self.warehouse, spread(payloads))
            metrics[BRONZE_TABLE] = append_bronze(self.warehouse, batch)
        return metrics

    def silver(self, tables: Iterable[str] = tuple(SILVER)) -> dict[str, int]:
        """Promote bronze into the silver ``tables``."""
        with logged(self.warehouse, "silver") as metrics:
            metrics |= promote_bronze(self.warehouse, tables)
        return metrics

    def gold(self) -> dict[str, int]:
        """Refresh the four gold reports."""
        with logged(self.warehouse, "gold") as metrics:
            metrics |= refresh_gold(self.warehouse)
        return metrics

    def run(
        self, first: str = STAGES[0], last: str = STAGES[-1]
    ) -> dict[str, dict[str, int]]:
        """Run the stages from ``first`` to ``last`` inclusive and return the metrics for each."""
        stages = STAGES[STAGES.index(first) : STAGES.index(last) + 1]
        return {stage: getattr(self, stage)() for stage in stages}

    def _pages(self, table: str) -> DataFrame:
        return read_table(self.warehouse.spark, self.data_dir, table)

    def _handover(self, name: str) -> str:
        return f"{self.warehouse.location}/handover/{name}"


def staged_run_restart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Simulate a partial silver load, restart from bronze and return shipping costs by port."""
    warehouse = Warehouse.copy_of(spark, data_dir, location=location)
    interrupted_run = StagedRun(warehouse, data_dir)
    interrupted_run.run(last="bronze")
    interrupted_run.silver(["silver_parts", "silver_prices", "silver_shipping"])

    reopened_warehouse = Warehouse(spark, warehouse.location)
    StagedRun(reopened_warehouse, data_dir).run(first="bronze")
    return reopened_warehouse.read("gold_shipping_cost_by_port")
