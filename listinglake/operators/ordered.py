"""Running aggregates over each key's ordered rows, without sorting a hot key in a single task.

A regular window sends all rows of a key to one task. This module first samples the data to detect
hot keys. Their rows are range-partitioned by the sort order, each range is aggregated separately,
and a small table of range totals carries the aggregates across range boundaries. All other keys
use a regular window. Sampling only selects the strategy: results are exact either way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    last,
    least,
    spark_partition_id,
)

from listinglake.operators.grouping import join_null_safe
from listinglake.sources.storage import checkpoint, checkpoint_with_metrics

HOT_KEY_ROWS_SETTING = "spark.listinglake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000
SAMPLES_PER_HOT_KEY = 100
# A key outside the 10,000 most frequent holds less than one row in 10,000.
MAX_HOT_KEYS = 10_000
MAX_RANGES = 20_000

# Window frame end bounds: the previous row, the current row, or the key's last row.
PRECEDING = -1
CURRENT = Window.currentRow
WHOLE_KEY = Window.unboundedFollowing


class MergeableAggregate(NamedTuple):
    """An aggregate that ignores nulls, with a function to merge results from adjacent ranges."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda earlier, later: coalesce(earlier + later, earlier, later)
)
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)
LAST = MergeableAggregate(
    lambda value: last(value, ignorenulls=True),
    lambda earlier, later: coalesce(later, earlier),
)


class RunningAggregate(NamedTuple):
    """The aggregate ``fold`` of the SQL expression ``value``, from a key's first row to ``until``."""

    fold: MergeableAggregate
    value: str
    until: int = CURRENT


ROW_NUMBER = RunningAggregate(SUM, "1L")
ROW_COUNT = RunningAggregate(SUM, "1L", WHOLE_KEY)


def previous_row(*columns: str) -> RunningAggregate:
    """Build a lag aggregate: the previous row's ``columns`` as a struct, null on a key's first row."""
    return RunningAggregate(LAST, f"struct({', '.join(columns)})", PRECEDING)


class HotKeys(NamedTuple):
    """Hashes of the hot keys, and the number of range partitions to split their rows into."""

    hashes: tuple[int, ...]
    ranges: int

    def test(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows whose ``keys`` are hot."""
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return expr(
            f"{_key_hash_sql(keys)} IN ({hash_literals})" if hash_literals else "false"
        )


NO_HOT_KEYS = HotKeys((), 0)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate which keys have too many rows for one task, from a small sample of the key columns."""
    threshold = _get_hot_key_threshold(df)
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / threshold)
    sampled = df.selectExpr(f"{_key_hash_sql(keys)} AS key").sample(fraction, seed=1)
    frequent_keys = (
        sampled.groupBy("key").count().filter(f"count > {threshold * fraction}")
    )
    counts = dict(
        frequent_keys.orderBy(desc("count"), "key").limit(MAX_HOT_KEYS).collect()
    )
    return HotKeys(
        tuple(counts),
        min(MAX_RANGES, int(4 * sum(counts.values()) / (threshold * fraction))),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a column per running aggregate, partitioned by ``keys`` and sorted by ``order_by``.

    The ordering must have no ties. With no ``keys``, the whole DataFrame is one group. Pass ``hot``
    to reuse hot keys found on a table that is cheap to sample; otherwise ``df`` is checkpointed
    first to avoid computing it twice.
    """
    if hot is None:
        df, metrics = checkpoint_with_metrics(df, size=count("*"))
        hot = (
            find_hot_keys(df, keys)
            if metrics["size"] > _get_hot_key_threshold(df)
            else NO_HOT_KEYS
        )
    if not hot.hashes:
        return _aggregate_over_window(df, keys, order_by, aggregates)
    is_hot = hot.test(keys)
    non_hot_df = _aggregate_over_window(df.filter(~is_hot), keys, order_by, aggregates)
    return non_hot_df.unionByName(
        _aggregate_over_ranges(
            df.filter(is_hot), keys, order_by, aggregates, hot.ranges
        )
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    start: int = 1,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``pos``, a bigint row number per key, sorted by ``order_by`` and starting at ``start``."""
    numbered = with_running_aggregates(df, keys, order_by, {"pos": ROW_NUMBER}, hot)
    return numbered.withColumn("pos", expr(f"pos + {start - 1}"))


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys) or '0'})"


def _aggregate_over_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            name: aggregator.aggregate(expr(value)).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            for name, (aggregator, value, frame_end) in aggregates.items()
        }
    )


def _aggregate_over_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    num_ranges: int,
) -> DataFrame:
    range_keys = [*keys, "_range"]
    total_aggs = {
        f"_total_{name}": agg._replace(until=WHOLE_KEY)
        for name, agg in aggregates.items()
    }
    partitioned = df.repartitionByRange(num_ranges, *keys, *order_by)
    with_range_id = partitioned.withColumn("_range", spark_partition_id())
    # Each job resamples the range bounds, so both consumers below must read the same checkpoint.
    partials = checkpoint(
        _aggregate_over_window(
            with_range_id, range_keys, order_by, {**aggregates, **total_aggs}
        )
    )

    carry_aggs = {
        f"_carry_{name}": RunningAggregate(
            agg.fold,
            f"_total_{name}",
            WHOLE_KEY if agg.until == WHOLE_KEY else PRECEDING,
        )
        for name, agg in aggregates.items()
    }
    # One row per key and range: at most MAX_RANGES + MAX_HOT_KEYS, so it is safe to broadcast.
    range_totals = partials.select(*range_keys, *total_aggs).distinct()
    carry_df = _aggregate_over_window(range_totals, keys, ["_range"], carry_aggs).drop(
        *total_aggs
    )

    def merge_carry(name: str, agg: RunningAggregate) -> Column:
        carry = col(f"_carry_{name}")
        return carry if agg.until == WHOLE_KEY else agg.fold.merge(carry, col(name))

    joined = join_null_safe(partials.drop(*total_aggs), broadcast(carry_df), range_keys)
    merged = joined.withColumns(
        {name: merge_carry(name, agg) for name, agg in aggregates.items()}
    )
    return merged.drop("_range", *carry_aggs)
