"""Exact deduplication by tree-merging sorted digest runs, using only Spark SQL functions.

Each input partition is reduced to a run: one entry per distinct text, sorted by a 64-bit digest.
In each shuffle round, partitions whose ids differ only in the next digit (base ``fan_in``) send
their runs to the lowest of those ids, as in a binomial tree. The merge keeps one entry per text,
with the preferred document id and the summed count. Entries with equal digests are merged only if
their length and SHA-256 also match.

A run is stored in chunks by digest range, and each range is merged independently. As runs become
fewer and longer, the ranges are narrowed, so chunk size stays stable and the root of the tree is
distributed across the cluster like its leaves. However many duplicates a text has, a merge sees at
most ``fan_in`` entries for it. Texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    inline_outer,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from listinglake.llm.corpus import filter_kept_documents
from listinglake.operators.joins import salted_join
from listinglake.sources.storage import stage, stage_with_metrics

DEDUP_KEYS = ["digest", "bytes", "sha256"]
# Approximate maximum number of distinct texts per chunk of a run.
PIECE_ENTRIES = 1024
# monotonically_increasing_id stores the row position in this many low bits, below the partition id.
POSITION_BITS = 33


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 16,
    digest: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts of any length are compared in full, without normalization; null is treated as empty.
    Duplicate rows are each counted and returned. Null ids rank last, so ``keep_id`` is null only if
    every id in the group is null. Other columns are ignored, and empty input produces empty output.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2.")

    def rank_ids(ids: Column) -> Column:
        """Map ids to ranks so that the preferred id sorts first. The mapping is its own inverse."""
        return ids if keep == "smallest" else bitwise_not(ids)

    text = coalesce(docs[text_col], lit(""))
    digests_df, metrics = stage_with_metrics(
        docs.select(
            docs[id_col].cast("long").alias("doc_id"),
            digest(text).cast("long").alias("digest"),
            octet_length(text).alias("bytes"),
            unhex(sha2(text, 256)).alias("sha256"),
            monotonically_increasing_id().alias("row"),
        ),
        size=count("*"),
        holders=expr(f"nvl(max(row >> {POSITION_BITS}), 0) + 1"),
        longest=expr(f"nvl(max(row % {1 << POSITION_BITS}), 0) + 1"),
    )
    runs = _build_sorted_runs(
        digests_df.withColumn("rank", rank_ids(col("doc_id"))), metrics["longest"]
    )
    stride = 1
    while stride < metrics["holders"]:
        stride *= fan_in
        runs = _best_entries(
            _shuffle_and_merge_runs(
                runs, stride, min(metrics["size"], stride * metrics["longest"])
            )
        )

    duplicate_groups = stage(
        runs.select(inline_outer("run")).filter("count > 1").drop("unnamed")
    )
    joined_df = salted_join(
        digests_df, duplicate_groups, DEDUP_KEYS, "row", "left", sizes=duplicate_groups
    )
    keep_id = coalesce(rank_ids(col("rank")), "doc_id")
    return joined_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("count", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return one row of ``docs`` per distinct text, with all columns, even if ids are not unique."""
    return filter_kept_documents(
        docs, find_exact_duplicates(docs, id_col, text_col, keep), id_col, text_col
    )


def _build_sorted_runs(digests_df: DataFrame, longest: int) -> DataFrame:
    """Return ``(holder, run)``: sorted chunks of each partition's entries, one per distinct text."""
    partition_id = shiftright("row", POSITION_BITS).alias("holder")
    distinct_df = digests_df.groupBy(partition_id, *DEDUP_KEYS).agg(
        F.min("rank").alias("rank"), count("*").alias("count")
    )
    entry = struct(*DEDUP_KEYS, isnull("rank").alias("unnamed"), "rank", "count")
    chunks = distinct_df.groupBy("holder", _digest_prefix(col("digest"), longest))
    return chunks.agg(sort_array(collect_list(entry)).alias("run")).select(
        "holder", "run"
    )


def _shuffle_and_merge_runs(runs: DataFrame, stride: int, longest: int) -> DataFrame:
    """Merge each group of ``stride`` partitions into one run of at most ``longest`` entries."""
    split_df = _split_runs_by_key(
        runs, lambda entry: _digest_prefix(entry.digest, longest)
    )
    # With a plain explode, Spark would recompute the slices to check that the array is non-empty.
    reassigned_df = split_df.selectExpr(
        f"holder - holder % {stride} holder", "explode_outer(stretches) run"
    )
    chunks = reassigned_df.groupBy(
        "holder", _digest_prefix(col("run")[0].digest, longest)
    )
    # sort_array uses a merge sort that takes advantage of the presorted runs.
    merged_run = sort_array(flatten(collect_list("run")))
    return chunks.agg(merged_run.alias("run")).select("holder", "run")


def _best_entries(runs: DataFrame) -> DataFrame:
    """Deduplicate each run, keeping the first (preferred) entry per text with the summed count."""

    def merge_entries(entries: Column) -> Column:
        total = aggregate(
            entries, lit(0).cast("long"), lambda acc, entry: acc + entry["count"]
        )
        return entries[0].withField("count", total)

    grouped_df = _split_runs_by_key(
        runs, lambda entry: struct(*(entry[name] for name in DEDUP_KEYS))
    )
    return grouped_df.select(
        "holder", transform("stretches", merge_entries).alias("run")
    )


def _split_runs_by_key(runs: DataFrame, key: Callable[[Column], Column]) -> DataFrame:
    """Add ``stretches``: the run split into slices of consecutive entries with the same ``key``."""
    run = col("run")
    indices = sequence(lit(0), size(run) - 1)
    start_indices = F.filter(
        indices, lambda i: (i == 0) | (key(get(run, i)) != key(get(run, i - 1)))
    )
    slice_expr = "slice(run, first + 1, nvl(get(firsts, n + 1), size(run)) - first)"
    slices = expr(f"transform(firsts, (first, n) -> {slice_expr})")
    return runs.withColumn("firsts", start_indices).withColumn("stretches", slices)


def _digest_prefix(digest: Column, longest: int) -> Column:
    """Return enough leading bits of a digest to split a run of ``longest`` entries into chunks."""
    return shiftright(digest, 64 - max(1, (longest // PIECE_ENTRIES).bit_length()))
