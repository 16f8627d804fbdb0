"""Joins that measure one side first, to salt its hot keys or to broadcast it if it is small."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from listinglake.schemas import LONG, struct
from listinglake.sources.literals import create_literal_df
from listinglake.sources.storage import stage_with_metrics

BROADCAST_KEYS_SETTING = "spark.listinglake.broadcastKeys"
DEFAULT_BROADCAST_KEYS = 1_000_000
BYTES_PER_KEY = 32
# The Bloom filter's false positive rate is about 1 in 500, and rises beyond eight million keys.
KEYS_PER_WORD, MAX_FILTER_WORDS = 2, 4_000_000
# A key outside the 50,000 most frequent holds less than one row in 50,000, and is not salted.
MAX_SLICED_KEYS = 50_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
    slice_rows: int = 200,
) -> DataFrame:
    """Perform an inner or left-sided equi-join, salting the hot keys of ``rows`` to avoid skew.

    The rows of a hot key are salted by hashing the SQL expression ``salt_by``, and the matching
    ``lookup`` rows are replicated for each salt. Skew is detected by row count, unlike Spark's
    adaptive skew join, which uses compressed bytes. ``sizes`` provides a ``count`` per key; without
    it, ``rows`` is read twice.
    """
    sizes = rows.groupBy(*keys).count() if sizes is None else sizes
    return join_with_salt_counts(
        rows, lookup, keys, salt_by, compute_salt_counts(sizes, keys, slice_rows), how
    )


def compute_salt_counts(
    sizes: DataFrame, keys: Sequence[str], slice_rows: int = 200
) -> dict[int, int]:
    """Map each hot key's hash to the number of salts it needs, given a ``count`` per key."""
    frequent_keys = sizes.filter(col("count") > slice_rows)
    hashed = frequent_keys.select(xxhash64(*keys).alias("hash"), "count")
    top_keys = hashed.orderBy(desc("count"), "hash").limit(MAX_SLICED_KEYS)
    hot_key_counts = dict(top_keys.groupBy("hash").sum("count").collect())
    rows_per_salt = max(slice_rows, sum(hot_key_counts.values()) // MAX_SLICED_KEYS)
    return {
        key: math.ceil(count / rows_per_salt)
        for key, count in hot_key_counts.items()
        if count > rows_per_salt
    }


def join_with_salt_counts(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    salt_counts: Mapping[int, int],
    how: str = "inner",
) -> DataFrame:
    """Perform a ``salted_join`` using a ``compute_salt_counts`` result, which joins can share."""
    if not salt_counts:
        return rows.join(lookup, list(keys), how)
    key_hash = xxhash64(*keys)
    schema = struct(_hot=LONG, _slices=LONG)
    salt_counts_df = broadcast(
        create_literal_df(rows.sparkSession, salt_counts.items(), schema)
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_counts = df.join(salt_counts_df, key_hash == col("_hot"), "left")
        return with_counts.withColumn("_slice", expr(salt_expr)).drop("_hot", "_slices")

    salted_rows = with_salt(rows, f"pmod(xxhash64({salt_by}), nvl(_slices, 1))")
    replicated_lookup = with_salt(lookup, "explode(sequence(0L, nvl(_slices, 1) - 1))")
    return salted_rows.join(replicated_lookup, [*keys, "_slice"], how).drop("_slice")


def prepare_key_filter(keys: DataFrame) -> DataFrame:
    """Stage narrow key columns used to filter wide rows, such as pages or documents.

    Keys within the configured size limit are broadcast to avoid shuffling the wide rows. Larger
    key sets use a regular join.
    """
    keys, _, can_broadcast = _stage_and_measure_keys(keys)
    return broadcast(keys) if can_broadcast else keys


def build_key_selector(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins rows with ``keys``, shuffling few non-matching rows.

    Key sets too large to broadcast are encoded in a bounded-size Bloom filter, one 64-bit word per
    row of a broadcast table. Only the rows that pass it are shuffled for the exact join.
    """
    keys, count, can_broadcast = _stage_and_measure_keys(keys)
    if can_broadcast:
        return lambda rows: rows.join(broadcast(keys), keys.columns, "left_semi")

    def filter_by_keys(rows: DataFrame) -> DataFrame:
        bloom_filter, might_contain = _build_bloom_filter(
            keys, count, [rows[name] for name in keys.columns]
        )
        return rows.join(bloom_filter, might_contain, "left_semi").join(
            keys, keys.columns, "left_semi"
        )

    return filter_by_keys


def exclude_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` on ``key`` against the single-column ``keys``, using null-safe equality.

    If there are too many keys to broadcast, only the rows that pass a Bloom filter are shuffled for
    the exact join. That reads ``rows`` twice, so it should be a materialized table.
    """
    keys, count, can_broadcast = _stage_and_measure_keys(keys)
    key = key.cast(keys.schema[0].dataType)
    key_matches = key.eqNullSafe(keys[0])
    if can_broadcast:
        return rows.join(broadcast(keys), key_matches, "left_anti")
    bloom_filter, might_contain = _build_bloom_filter(keys, count, [key])
    candidates = rows.join(bloom_filter, might_contain, "left_semi")
    return rows.join(bloom_filter, might_contain, "left_anti").union(
        candidates.join(keys, key_matches, "left_anti")
    )


def _build_bloom_filter(
    keys: DataFrame, count: int, probe: list[Column]
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of ``keys`` and the join condition that tests ``probe``."""
    num_words = min(count // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)

    def hash_to_word_and_mask(columns: Sequence[Column | str]) -> tuple[Column, Column]:
        key_hash = xxhash64(*columns)
        positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (46, 52, 58)
        )
        bits = (
            call_function("shiftleft", expr("1L"), position) for position in positions
        )
        return pmod(key_hash, lit(num_words)), reduce(lambda a, b: a.bitwiseOR(b), bits)

    word_index, mask = hash_to_word_and_mask(keys.columns)
    bloom_filter = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word_index, mask = hash_to_word_and_mask(probe)
    return bloom_filter, (word_index == bloom_filter["_word"]) & (
        bloom_filter["_bits"].bitwiseAND(mask) == mask
    )


def _stage_and_measure_keys(keys: DataFrame) -> tuple[DataFrame, int, bool]:
    """Return the staged keys, their row count, and whether they are small enough to broadcast."""
    key_bytes = octet_length(concat_ws("", *keys.columns))
    keys, metrics = stage_with_metrics(
        keys, size=F.count("*"), bytes=coalesce(F.sum(key_bytes), lit(0))
    )
    limit = int(
        keys.sparkSession.conf.get(BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS))
    )
    return (
        keys,
        metrics["size"],
        metrics["size"] <= limit and metrics["bytes"] <= limit * BYTES_PER_KEY,
    )
