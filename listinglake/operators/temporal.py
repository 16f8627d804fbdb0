"""As-of joins and trailing time windows that scale linearly with row count and handle skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, isnull, struct

from listinglake.operators.ordered import (
    LAST,
    PRECEDING,
    HotKeys,
    RunningAggregate,
    find_hot_keys,
    with_running_aggregates,
)

MICROSECONDS_PER_DAY = 86_400_000_000


def as_of_join(
    requests: DataFrame,
    history: DataFrame,
    key: str,
    time_column: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join each distinct request to the latest ``history`` row for its key at or before its timestamp.

    ``history`` must have at most one row per key and timestamp. Its columns are null for unmatched
    requests. Both sides are unioned and scanned in time order, which avoids join fan-out.
    """
    value_columns = [name for name in history.columns if name not in (key, time_column)]
    request_columns = [
        name for name in requests.columns if name not in (key, time_column)
    ]
    history_events = history.select(
        key, time_column, struct(*value_columns).alias("_known")
    )
    events = history_events.unionByName(requests, allowMissingColumns=True)
    order_by = [time_column, isnull("_known"), *request_columns]
    filled = with_running_aggregates(
        events, [key], order_by, {"_answer": RunningAggregate(LAST, "_known")}, hot_keys
    )
    return filled.filter("_known IS NULL").select(*requests.columns, "_answer.*")


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    days: int,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add per-key ``aggregates`` over a trailing window starting exactly ``days`` before each row.

    The current row is excluded, and an aggregate is null if its window is empty. ``df`` must have
    at most one row per key and timestamp. A sliding frame would rescan the whole window for every
    row. Instead, time is split into window-sized blocks, so each window is a suffix of one block
    plus a prefix of the next, and two cumulative scans cover it (van Herk 1992; Gil and Werman 1993).
    """
    window_micros = days * MICROSECONDS_PER_DAY
    bucketed = df.selectExpr(
        "*",
        f"pmod(unix_micros({time_column}), {window_micros}) AS _offset",
        "explode(array(0, 1)) AS _carried",
    ).withColumn(
        "_block",
        expr(f"(unix_micros({time_column}) - _offset) div {window_micros} + _carried"),
    )
    block_keys = [*keys, "_block"]
    hot_keys = find_hot_keys(bucketed, block_keys)

    def partial_aggs(prefix: str, carried: int) -> dict[str, RunningAggregate]:
        return {
            prefix
            + name: RunningAggregate(
                agg.fold, f"if(_carried = {carried}, {agg.value}, NULL)", PRECEDING
            )
            for name, agg in aggregates.items()
        }

    forward_scan = with_running_aggregates(
        bucketed,
        block_keys,
        ["_offset", "_carried"],
        partial_aggs("_start_", 0),
        hot_keys,
    )
    both_scans = with_running_aggregates(
        forward_scan,
        block_keys,
        [desc("_offset"), desc("_carried")],
        partial_aggs("_end_", 1),
        hot_keys,
    )
    merged_columns = (
        agg.fold.merge(col(f"_end_{name}"), col(f"_start_{name}")).alias(name)
        for name, agg in aggregates.items()
    )
    return both_scans.filter("_carried = 0").select(*df.columns, *merged_columns)
