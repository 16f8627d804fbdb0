"""Append-only Parquet snapshot tables, used for bronze and silver.

Files are partitioned as ``rebuild=<n>/scrape_date=<date>``, so a load reads only the dates that it
touches, and a corrupt file affects only one date. ``rebuild`` is 0 unless a date has been replaced.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from listinglake.functions.dates import scraped_on
from listinglake.schemas import DATE, INT, LONG, struct
from listinglake.sources.storage import (
    StoragePath,
    observe,
    stage,
    staging_scope,
    write_parquet,
)

HIGHEST_ID = "_highest_id"
# Metadata columns stored with every row, whether or not the table's schema exposes them, and their
# defaults for inherited rows.
METADATA_SCHEMA = struct(id=LONG, rebuild=INT, scrape_date=DATE)
INHERITED_DEFAULTS = {"id": "0", "rebuild": "0", "scrape_date": "to_date(scraped_at)"}
# Late-arriving records spread a small batch over many date partitions, where file overhead dominates.
DATES_PER_TASK = 16
# Each additional time range in a filter enlarges the query plan and the generated code.
MAX_SCAN_RANGES = 4


@dataclass(frozen=True)
class HistoryTable:
    """A table stored in ``folder``, optionally layered on ``inherited`` rows stored elsewhere."""

    folder: StoragePath
    schema: StructType
    owner: str
    inherited: DataFrame | None = None

    def read(
        self,
        dates: Collection[date] | None = None,
        after_id: int | None = None,
        skip_damaged: bool = False,
    ) -> DataFrame:
        """Read the table, optionally filtered to scrape ``dates`` and to ids above ``after_id``."""
        df = self._with_bookkeeping(skip_damaged)
        if dates is not None:
            # The date filter prunes partitions; the timestamp filter skips inherited files.
            date_filter = expr(
                f"scrape_date IN ({_date_literals_sql(dates) or 'NULL'})"
            )
            df = df.filter(date_filter & scraped_on(dates, MAX_SCAN_RANGES))
        if after_id is not None:
            df = df.filter(f"id > {after_id}")
        return df.drop(*self._hidden().names)

    def scrape_dates(self) -> DataFrame:
        """Return the ``scrape_date`` of every row, reading only the footers of the table's files."""
        return self._with_bookkeeping().select("scrape_date")

    def append(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        num_tasks: int | None = None,
        dates: Collection[date] = (),
    ) -> int:
        """Append ``df`` and return the number of rows written. Set ``num_tasks`` if its size is known.

        ``order_by`` must uniquely order the rows within a snapshot. Rows without an ``id`` get new,
        higher ids, which increase within a listing by time and then by ``order_by``. A batch that
        fits in one task is still split across several if it is known to span many ``dates``.
        """
        return self._write(
            df, order_by, num_tasks, _active_rebuild_sql(self._rebuilds()), dates
        )

    def replace_date(
        self,
        day: date,
        df: DataFrame,
        order_by: Sequence[str],
        retained_df: DataFrame | None = None,
    ) -> int:
        """Overwrite one scrape date with ``df`` plus the existing rows in ``retained_df``.

        The rows are written as a new rebuild alongside the old ones and then committed with a marker
        file, so the replacement is atomic for readers.
        """
        existing_rebuilds = (
            int(path.name.split("=")[1]) for path in self.folder.glob("rebuild=*")
        )
        rebuild = max([0, *existing_rebuilds, *self._rebuilds().values()]) + 1
        rows_written = self._write(
            df.filter(scraped_on([day])), order_by, None, str(rebuild)
        )
        if retained_df is not None:
            rows_written += self._write(
                retained_df.filter(scraped_on([day])), [], None, str(rebuild)
            )
        (self.folder / f"_rebuilds/{day.isoformat()}_{rebuild:06d}").create()
        return rows_written

    def highest_id(self) -> int:
        """Return the highest id assigned so far, or 0.

        Each write records this high-water mark, so the table is scanned only initially and after a
        failed write.
        """
        stored_max_id = (self.folder / HIGHEST_ID).read_number()
        if stored_max_id is not None:
            return stored_max_id
        return self._with_bookkeeping().selectExpr("coalesce(max(id), 0)").first()[0]

    def version(self) -> str:
        """Return a version string that changes whenever rows are appended or a date is replaced."""
        return f"{self.highest_id()}.{max(self._rebuilds().values(), default=0)}"

    def _write(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        num_tasks: int | None,
        rebuild_sql: str,
        dates: Collection[date] = (),
    ) -> int:
        with staging_scope():
            # Range partitioning samples its input first, so stage it to avoid computing it twice.
            df = stage(df) if num_tasks and num_tasks > 1 else df
            max_id = self.highest_id()
            partitioned = self._arranged(df, order_by, num_tasks, dates, max_id + 1)
            observed, observation = observe(
                partitioned.withColumn("rebuild", expr(rebuild_sql)),
                highest=expr(f"greatest(max(id), {max_id})"),
            )
            max_id_file = self.folder / HIGHEST_ID
            max_id_file.create("", overwrite=True)
            partition_columns = ("rebuild", "scrape_date")
            rows_written = write_parquet(
                observed, self.folder.path, *partition_columns, mode="append"
            )
            max_id_file.create(str(observation.get["highest"]), overwrite=True)
        return rows_written

    def _arranged(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        num_tasks: int | None,
        dates: Collection[date],
        first_id: int,
    ) -> DataFrame:
        # Range partitioning splits a skewed date or listing across tasks, gives each task few dates
        # to write, and leaves the files sorted by listing so their statistics enable data skipping.
        sort_keys = ["scrape_date", self.owner, "scraped_at", *order_by]
        dated = df.selectExpr("*", "to_date(scraped_at) AS scrape_date")
        if num_tasks == 1 and (
            boundaries := sorted(dates)[DATES_PER_TASK::DATES_PER_TASK]
        ):
            partition_id = expr(
                f"size(filter(array({_date_literals_sql(boundaries)}), cut -> cut <= scrape_date))"
            )
            partitioned = dated.repartitionById(len(boundaries) + 1, partition_id)
        else:
            partitioned = dated.repartitionByRange(
                *([num_tasks] if num_tasks else []), *sort_keys
            )
        # The sort keys define a total order, so a retried task assigns the same ids.
        return partitioned.sortWithinPartitions(*sort_keys).selectExpr(
            *(name for name in self.schema.names if name != "id"),
            (
                "id"
                if "id" in df.columns
                else f"monotonically_increasing_id() + {first_id} AS id"
            ),
            "scrape_date",
        )

    def _hidden(self) -> StructType:
        return StructType(
            [field for field in METADATA_SCHEMA if field.name not in self.schema.names]
        )

    def _with_bookkeeping(self, skip_damaged: bool = False) -> DataFrame:
        hidden_schema = self._hidden()
        rebuilds = self._rebuilds()
        reader = self.folder.spark.read.schema(
            StructType([*self.schema, *hidden_schema])
        )
        df = reader.option("ignoreCorruptFiles", skip_damaged).parquet(self.folder.path)
        if self.inherited is not None:
            df = df.union(
                self.inherited.selectExpr(
                    "*", *map(INHERITED_DEFAULTS.get, hidden_schema.names)
                )
            )
        # Prune the superseded partitions of replaced dates, which may be unreadable.
        return (
            df.filter(f"rebuild = {_active_rebuild_sql(rebuilds)}") if rebuilds else df
        )

    def _rebuilds(self) -> dict[str, int]:
        """Return the latest rebuild number for each replaced scrape date."""
        markers = (path.name.split("_") for path in self.folder.glob("_rebuilds/*"))
        return {day: int(rebuild) for day, rebuild in markers}


def _date_literals_sql(dates: Collection[date]) -> str:
    return ", ".join(f"DATE'{day}'" for day in sorted(dates))


def _active_rebuild_sql(rebuilds: Mapping[str, int]) -> str:
    cases = " ".join(
        f"WHEN DATE'{day}' THEN {rebuild}" for day, rebuild in rebuilds.items()
    )
    return f"CASE scrape_date {cases} ELSE 0 END" if cases else "0"
