"""Detect descriptions that are exact or near duplicates of an earlier listing's.

Exact duplicates are collapsed first. The distinct sets are then bucketed by their rarest shingles
(prefix filtering), which loses no matches and separates texts that share only boilerplate. Since
one match is enough, a listing probes only the first few members of its buckets and widens the range
only while it is unmatched. A large cluster of near duplicates therefore takes linear work, while an
unmatched listing is still checked against every candidate.

Sellers use a limited vocabulary, so even the buckets of the rarest shingles grow with the catalog.
Every bucket entry therefore carries a sketch of its set, which prunes impossible pairs during the
bucket join. Only the remaining pairs are shuffled and compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr

from listinglake.functions.text import tokens
from listinglake.operators.joins import build_key_selector, salted_join
from listinglake.operators.ordered import find_hot_keys, with_row_number
from listinglake.operators.set_prefixes import (
    passes_positional_filter,
    build_prefix_index,
)
from listinglake.operators.set_sketches import (
    SKETCH_COLUMNS,
    passes_sketch_filter,
    sketches,
    filter_with_earlier_candidate,
)
from listinglake.snapshots import get_latest_parts
from listinglake.sources.storage import stage
from listinglake.sources.tables import read_table

JACCARD_THRESHOLD = 0.8
BUCKET_KEYS = ["element", "central"]
# Factor by which the range of probed bucket positions grows on each pass.
COMPARISON_WINDOW_SIZE = 8
# Maximum bucket size to prefilter in one task. The passes spread larger buckets across tasks.
SCREENED = 100_000


def build_shingle_sets(parts: DataFrame) -> DataFrame:
    """Return the hashed, sorted three-token ``shingles`` of each listing's latest description."""
    tokenized = get_latest_parts(parts, "description").select(
        "ref_no", explode(array(tokens("description"))).alias("w")
    )
    trigrams = (
        "transform(sequence(2, size(w) - 1), i -> xxhash64(w[i - 2], w[i - 1], w[i]))"
    )
    return tokenized.filter("size(w) >= 3").selectExpr(
        "ref_no", f"sort_array(array_distinct({trigrams})) AS shingles"
    )


def find_near_duplicates(sets: DataFrame) -> DataFrame:
    """Match each set to one with a smaller ``ref_no`` that meets the Jaccard threshold, if any."""
    digest = expr("struct(xxhash64(shingles), xxhash64(reverse(shingles), 1))")
    sets = stage(sets.withColumn("digest", digest))
    distinct_sets = stage(
        sets.groupBy("digest").agg(
            F.min("ref_no").alias("ref_no"),
            F.first("shingles").alias("shingles"),
            count("*").alias("count"),
        )
    )
    canonical_refs = distinct_sets.selectExpr("digest", "ref_no AS match_ref_no")
    exact_duplicates = (
        salted_join(sets, canonical_refs, ["digest"], "ref_no", sizes=distinct_sets)
        .filter("match_ref_no < ref_no")
        .selectExpr("ref_no", "match_ref_no", "1D AS similarity")
    )
    members, unmatched = _build_bucket_members_and_probes(distinct_sets)
    may_match = passes_sketch_filter(JACCARD_THRESHOLD) & passes_positional_filter(
        JACCARD_THRESHOLD
    )

    def join_earlier_members(probes: DataFrame, first: int, last: int) -> DataFrame:
        in_range = members.filter(col("pos").between(first, last))
        # Members are replicated for each salt, so give each salt at least as many probe rows.
        pairs = salted_join(
            probes, in_range, BUCKET_KEYS, "ref_no", slice_rows=200 + last - first
        )
        return pairs.filter("match_ref_no < ref_no")

    matches, probed_pos = [exact_duplicates], 0
    while not unmatched.isEmpty():
        end_pos = max(probed_pos, 1) * COMPARISON_WINDOW_SIZE
        pairs = join_earlier_members(unmatched, probed_pos + 1, end_pos).filter(
            may_match
        )
        matches.append(stage(_best_matches(pairs, distinct_sets)))
        remaining = join_earlier_members(unmatched, end_pos + 1, end_pos + 1).select(
            unmatched.columns
        )
        unmatched = stage(remaining.join(matches[-1], "ref_no", "left_anti"))
        probed_pos = end_pos
    return reduce(DataFrame.union, matches)


def _build_bucket_members_and_probes(
    distinct_sets: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return each bucket's members, numbered in ``ref_no`` order, and the rows that probe it.

    A set is ``central`` at a shingle if it could match another set with as many unshared shingles
    before that one. Every match has at least one central side, so non-central entries are never
    paired. This avoids comparing the many texts that fill in the same template differently.
    """
    prefixes = build_prefix_index(
        distinct_sets, "ref_no", "shingles", JACCARD_THRESHOLD
    )
    is_central = expr(f"rest >= {JACCARD_THRESHOLD} * (2 * size - rest)")
    with_sketches = prefixes.join(
        sketches(distinct_sets, "ref_no", "shingles"), "ref_no"
    )
    prefixes = stage(with_sketches.withColumn("central", is_central))
    other_cols = (
        f"{name} AS other_{name}" for name in ("size", "rest", *SKETCH_COLUMNS)
    )
    numbered = with_row_number(
        prefixes, BUCKET_KEYS, ["ref_no"], hot=find_hot_keys(prefixes, BUCKET_KEYS)
    )
    members = numbered.selectExpr(
        *BUCKET_KEYS, "pos", "ref_no AS match_ref_no", *other_cols
    )
    probe_flags = expr("explode(if(central, array(true, false), array(true)))")
    return stage(members), stage(
        _filter_candidate_entries(prefixes).withColumn("central", probe_flags)
    )


def _filter_candidate_entries(prefixes: DataFrame) -> DataFrame:
    """Keep entries that may match a smaller ``ref_no``, plus all entries of oversized buckets."""
    counts = prefixes.groupBy("element").count()
    hot_keys = stage(counts.filter(f"count > {SCREENED}").select("element"))
    regular_entries, hot_entries = (
        prefixes.join(hot_keys, "element", how) for how in ("anti", "semi")
    )
    return filter_with_earlier_candidate(
        regular_entries, "ref_no", JACCARD_THRESHOLD
    ).unionByName(hot_entries)


def _best_matches(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each listing's best match in ``pairs`` by exact Jaccard, if it meets the threshold."""
    jaccard = "shared / (size(shingles) + size(other) - shared)"
    pairs = stage(pairs.select("ref_no", "match_ref_no").distinct())
    candidate_refs = pairs.selectExpr(
        "explode(array(ref_no, match_ref_no)) AS ref_no"
    ).distinct()
    sets = build_key_selector(candidate_refs)(sets)
    other_sets = sets.selectExpr("ref_no AS match_ref_no", "shingles AS other")
    return (
        salted_join(pairs, other_sets, ["match_ref_no"], "ref_no")
        .join(sets.select("ref_no", "shingles"), "ref_no")
        .withColumn("shared", expr("size(array_intersect(shingles, other))"))
        .groupBy("ref_no")
        .agg(expr(f"max(struct({jaccard} AS similarity, match_ref_no)) AS best"))
        .filter(f"best.similarity >= {JACCARD_THRESHOLD}D")
        .select("ref_no", "best.match_ref_no", "best.similarity")
    )


def near_duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose description exactly or nearly duplicates that of a smaller ``ref_no``."""
    return find_near_duplicates(
        build_shingle_sets(read_table(spark, data_dir, "silver_parts"))
    )
