"""Exact medians and quantiles that never collect a group's values in one task.

Spark's built-in ``median`` holds every distinct value of a group in one executor's memory. Instead,
``compute_distribution`` computes each value's frequency and cumulative count within its group. The
aggregates below then derive quantiles from those counts in a regular ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.operators.ordered import (
    SUM,
    WHOLE_KEY,
    HotKeys,
    RunningAggregate,
    with_running_aggregates,
)


def compute_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *extra_aggs: Column,
    weight: str = "1L",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per group and distinct ``value`` (including null), with ``extra_aggs``.

    ``frequency`` is the sum of ``weight``, ``at_most`` is the inclusive cumulative count of the
    group's non-null values, and ``value_count`` is their total count. Passing ``hot`` avoids
    checkpointing and sampling the counts.
    """
    counts = df.groupBy(*keys, value).agg(
        F.expr(f"sum({weight}) AS frequency"), *extra_aggs
    )
    non_null_count = f"if({value} IS NULL, 0L, frequency)"
    aggregates = {
        "at_most": RunningAggregate(SUM, non_null_count),
        "value_count": RunningAggregate(SUM, non_null_count, WHOLE_KEY),
    }
    return with_running_aggregates(counts, keys, [value], aggregates, hot)


def quantile(value: str, probability: float) -> Column:
    """Aggregate a distribution to a quantile, interpolated at rank ``probability * (n - 1)``.

    ``value`` is the distribution's value column, or any SQL expression that increases with it.
    """
    rank = f"{probability}D * (value_count - 1)"
    lower = f"min(if(at_most > floor({rank}), double({value}), NULL))"
    upper = f"min(if(at_most > ceil({rank}), double({value}), NULL))"
    return F.expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")


def median(value: str) -> Column:
    """Aggregate a distribution to its median, averaging the middle two values for an even count."""
    return quantile(value, 0.5)


def mean(value: str) -> Column:
    """Aggregate a distribution to the mean of its non-null values, using their exact sum."""
    return F.expr(f"try_divide(double(sum({value} * frequency)), max(value_count))")


def compute_medians(df: DataFrame, **expressions: str) -> dict[str, float | None]:
    """Return the exact global median of each named SQL expression, or None if it has no values."""
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in expressions.items()
    )
    stacked = df.selectExpr(f"stack({len(expressions)}, {stack_args}) AS (name, value)")
    medians = (
        compute_distribution(stacked, ["name"], "value")
        .groupBy("name")
        .agg(median("value"))
    )
    return dict.fromkeys(expressions) | dict(medians.collect())
