"""Warehouse initialisation and SQL queries."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from listinglake.schemas import LONG, TABLES, STRING, struct
from listinglake.session import run_concurrently
from listinglake.sources.literals import create_literal_df
from listinglake.sources.tables import read_table
from listinglake.sources.warehouse import HISTORY_TABLES, Warehouse

QUOTES_BY_MAKE_SQL = """
    SELECT make, count(*) AS quotes, count(DISTINCT ref_no) AS listings, min(price) AS cheapest
    FROM silver_shipping JOIN silver_parts USING (ref_no, scraped_at)
    WHERE destination_port = :port AND price >= :min_price
    GROUP BY make
"""


def import_history(warehouse: Warehouse, data_dir: str) -> dict[str, int]:
    """Backfill each empty bronze and silver table with the unmodified rows in ``data_dir``."""

    def backfill_table(table: str) -> int:
        if not warehouse.read(table).isEmpty():
            return 0
        df = read_table(warehouse.spark, data_dir, table)
        unique_column = TABLES[table].names[0]
        return warehouse.history(table).append(df, [unique_column])

    return run_concurrently(warehouse.spark, backfill_table, HISTORY_TABLES)


def warehouse_init(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create the eleven tables, import history, rerun table creation and return row counts."""
    warehouse = Warehouse(spark, location)
    warehouse.create_tables()
    import_history(warehouse, data_dir)
    warehouse.create_tables()
    layers = warehouse.tables()
    row_counts = run_concurrently(
        spark, lambda table: warehouse.read(table).count(), layers
    )
    return create_literal_df(
        spark,
        [(table, layer, row_counts[table]) for table, layer in layers.items()],
        struct(table_name=STRING, layer=STRING, row_count=LONG),
    )


def warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    port: str = "ST. ELVRIN'S",
    min_price: Decimal = Decimal(50),
) -> DataFrame:
    """Aggregate quotes to ``port`` of at least ``min_price`` by make, using parameterised SQL."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    return warehouse.sql(QUOTES_BY_MAKE_SQL, {"port": port, "min_price": min_price})
