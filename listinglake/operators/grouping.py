"""Per-key deduplication and top-k selection, and join helpers for nullable or skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, struct

# Up to this k, Spark applies a window group limit in each map task, before the shuffle.
MAX_TOP_K = 999


def get_latest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, using map-side aggregation."""
    payload = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(payload, struct(*order_by)).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def get_top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "pos",
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in ``rank_col``.

    Each map task shuffles at most ``k`` rows per key, regardless of skew.
    """
    if not 1 <= k <= MAX_TOP_K:
        raise ValueError(f"k must be from 1 to {MAX_TOP_K}, not {k}.")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``, pruning rows before the shuffle."""
    return get_top_k_per_key(df, keys, order_by, 1, "_place").drop("_place")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left-sided equi-join, keeping the left key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def prepare_skew_join_lookup(aggregated: DataFrame) -> DataFrame:
    """Prepare the result of a ``groupBy`` or ``distinct`` for a join with a skewed DataFrame.

    Spark splits a skewed join only if it shuffles both sides for that join, but it would normally
    reuse the aggregation's partitioning. Hiding that partitioning costs one shuffle of the
    aggregated rows, whose actual size then also determines whether they are broadcast.
    """
    num_partitions = int(
        aggregated.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return aggregated.coalesce(num_partitions)
