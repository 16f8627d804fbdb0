"""Lossless prefix and positional filters for Jaccard similarity joins (Xiao et al., WWW 2008).

Each set is ordered with its rarest elements first. If two sets meet the threshold, their first
common element must be in a short prefix of both, since the rest of their overlap has to follow it.
Frequent elements such as boilerplate sort last, so sets that share only those are never compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, explode, expr, row_number, size

from listinglake.operators.joins import salted_join
from listinglake.sources.storage import stage


def build_prefix_index(
    sets: DataFrame, key: str, elements_col: str, threshold: float
) -> DataFrame:
    """Return ``(key, size, element, rest)`` for each element that can be a similar pair's first match.

    ``elements_col`` must be an array column without duplicates. ``rest`` is the suffix length,
    including the current element. ``sets`` is read twice.
    """
    with_size = sets.select(
        key, size(elements_col).cast("long").alias("size"), elements_col
    )
    exploded = with_size.select(key, "size", explode(elements_col).alias("element"))
    shared_counts = stage(exploded.groupBy("element").count().filter("count > 1"))
    with_counts = salted_join(
        exploded, shared_counts, ["element"], key, sizes=shared_counts
    )
    by_frequency_desc = Window.partitionBy(key).orderBy(desc("count"), "element")
    ranked = with_counts.withColumn(
        "rest", row_number().over(by_frequency_desc).cast("long")
    )
    return ranked.filter(f"rest >= {threshold} * size").select(
        key, "size", "element", "rest"
    )


def passes_positional_filter(threshold: float) -> Column:
    """Return a predicate for whether two sets can meet ``threshold`` if only their suffixes overlap.

    Requires the columns ``size``, ``rest``, ``other_size`` and ``other_rest``.
    """
    max_overlap = "least(rest, other_rest)"
    return expr(f"{max_overlap} >= {threshold} * (size + other_size - {max_overlap})")
