"""Landing directories, where upstream jobs write Parquet files for streaming ingestion."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from listinglake.schemas import TABLES
from listinglake.session import configure
from listinglake.sources.storage import StoragePath

DEFAULT_REPLAY_BATCHES = 3
BATCH_BYTES_SETTING = "spark.listinglake.streamBatchBytes"
DEFAULT_BATCH_BYTES = 64 * 2**30


def read_landing_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Read the files in ``landing_dir`` as a stream with the declared schema of ``table``.

    A backlog is processed oldest first, in micro-batches of a configurable maximum size.
    """
    StoragePath(spark, landing_dir).make_folder()
    reader = configure(spark).readStream.schema(TABLES[table])
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    rate_limited_reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return rate_limited_reader.parquet(landing_dir, recursiveFileLookup=True)


def replay_table(
    df: DataFrame,
    order_by: str,
    landing_dir: str,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> Iterator[int]:
    """Backfill a stream by copying ``df`` to ``landing_dir`` in batches of roughly equal size.

    Rows are split into ``deliveries`` ranges of the non-null column ``order_by``. Each iteration
    writes one batch, unless an earlier replay already wrote it, and yields its index.
    """
    quantiles = [step / deliveries for step in range(1, deliveries + 1)]
    sort_key = col(order_by).cast("long")
    upper_bounds = (
        df.select(percentile_approx(sort_key, quantiles, 100)).first()[0] or []
    )
    batch_index_col = sum(
        ((sort_key > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    for batch_index in range(deliveries):
        batch_dir = StoragePath(
            df.sparkSession, f"{landing_dir}/delivery-{batch_index}"
        )
        if not batch_dir.glob("*.parquet"):
            df.filter(batch_index_col == batch_index).write.parquet(
                batch_dir.path, mode="append"
            )
        yield batch_index
