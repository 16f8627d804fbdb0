"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Documents with identical shingle sets are first collapsed into one set. Sets whose signatures match
in a band share a bucket. Candidate pairs are pruned by signature (see ``minhash``), and texts are
joined in for exact comparison only for the remaining pairs.

A bucket is never expanded into all its pairs. Its members are compared with one center member,
which connects a cluster of near duplicates in linear time. Then, only if a bucket still spans
several components, members outside the largest one are compared with those of other components.

Boilerplate shared by many documents produces oversized buckets of dissimilar documents. Instead of
being capped, these buckets are split on their members' rare shingles with no loss of recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    substring,
    xxhash64,
)

from listinglake.llm.columns import sanitize_text
from listinglake.llm.corpus import filter_kept_documents
from listinglake.llm.minhash import MinHash
from listinglake.llm.shingles import compute_overlap_sizes, shingle_hashes
from listinglake.operators.components import connected_components
from listinglake.operators.joins import build_key_selector, salted_join
from listinglake.operators.set_prefixes import (
    passes_positional_filter,
    build_prefix_index,
)
from listinglake.session import register_module_by_value
from listinglake.sources.storage import stage, stage_with_metrics, stage_result

register_module_by_value(__name__)

PAIR_COLUMNS = ["doc_id", "other_id"]


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    crowded: int = 32,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked if the exact Jaccard similarity of their full texts meets the threshold.
    Each connected component is labeled with its smallest id, and that document is kept. Buckets
    larger than ``crowded`` are split, which affects performance but not the result.

    Null texts and texts without words are never linked. Neither are rows with a null id, which are
    kept with a null component. Duplicate rows are all returned. If different texts share an id, the
    links of each apply to that id. Other columns are ignored, and empty input produces empty
    output.
    """
    texts = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        sanitize_text(docs[text_col]).alias("text"),
    )

    def assign_components() -> DataFrame:
        signatures = stage(_compute_signatures(texts, minhash))
        comparable = signatures.filter("set_digest IS NOT NULL")
        distinct_sets = stage(
            comparable.groupBy("set_digest", "size", "signature").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("count")
            )
        )
        labeled_sets = _with_components(
            distinct_sets, _find_components(distinct_sets, texts, minhash, crowded)
        )
        labels = labeled_sets.select("set_digest", "component")
        digests = comparable.select("doc_id", "size", "set_digest")
        labeled_docs = salted_join(
            digests, labels, ["set_digest"], "doc_id", sizes=distinct_sets
        ).drop("set_digest")
        singletons = signatures.filter("set_digest IS NULL").selectExpr(
            "doc_id", "size", "doc_id component"
        )
        return labeled_docs.unionByName(singletons).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "component AS component_id",
            "doc_id <=> component AS kept",
        )

    return stage_result(docs.sparkSession, assign_components)


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, minhash, id_col, text_col), id_col, text_col
    )


def _find_components(
    distinct_sets: DataFrame, texts: DataFrame, minhash: MinHash, crowded: int
) -> DataFrame:
    buckets = stage(_find_candidate_buckets(distinct_sets, minhash))
    texts = stage(build_key_selector(buckets.select("doc_id").distinct())(texts))
    signatures = distinct_sets.select("doc_id", "signature")
    members = stage(
        _with_bucket_centres(
            _split_large_buckets(buckets, texts, minhash, crowded), minhash
        )
    )
    center_pairs = stage(
        _filter_pairs_by_size(members.filter("doc_id <> other_id"), minhash)
    )
    components = connected_components(
        _verify_candidate_pairs(center_pairs, signatures, texts, minhash)
    )
    cross_pairs = _filter_pairs_by_size(
        _cross_component_pairs(_with_components(members, components)), minhash
    )
    cross_edges = _verify_candidate_pairs(
        stage(cross_pairs.join(center_pairs, PAIR_COLUMNS, "left_anti")),
        signatures,
        texts,
        minhash,
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(components.union(cross_edges))
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(doc_id, size, signature, set_digest)``; empty sets and null ids get a null digest."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = list(shingle_hashes(batch["text"], minhash.words))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": pa.array(map(len, shingle_sets), pa.int64()),
                    "signature": pa.array(
                        minhash.signatures(shingle_sets), pa.binary()
                    ),
                    "set_digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                }
            )

    signatures = texts.mapInArrow(
        hash_batches, "doc_id long, size long, signature binary, set_digest binary"
    )
    return signatures.withColumn(
        "set_digest", expr("if(size > 0 AND doc_id IS NOT NULL, set_digest, NULL)")
    )


def _find_candidate_buckets(distinct_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(bucket, doc_id, size, count)`` for LSH buckets that contain more than one set."""
    rows_per_band = minhash.band_rows
    band_keys = [
        xxhash64(
            lit(band), substring("signature", band * rows_per_band + 1, rows_per_band)
        )
        for band in range(minhash.bands)
    ]
    bands = distinct_sets.select(
        "doc_id", "size", explode(array(*band_keys)).alias("bucket")
    )
    shared_buckets = stage(bands.groupBy("bucket").count().filter("count > 1"))
    members = build_key_selector(shared_buckets.select("bucket"))(bands)
    return salted_join(
        members, shared_buckets, ["bucket"], "doc_id", sizes=shared_buckets
    )


def _split_large_buckets(
    buckets: DataFrame, texts: DataFrame, minhash: MinHash, crowded: int
) -> DataFrame:
    """Split buckets larger than ``crowded`` and return ``(bucket, doc_id, size, rest)``.

    ``rest`` is an upper bound on a member's shingle overlap for matches found through that bucket.
    """
    small_buckets = (
        buckets.filter(f"count <= {crowded}")
        .drop("count")
        .withColumn("rest", col("size"))
    )
    large_buckets = buckets.filter(f"count > {crowded}")
    if large_buckets.isEmpty():
        return small_buckets

    @arrow_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        hash_sets = shingle_hashes(batch, minhash.words)
        return pa.array(
            [hashes.view(np.int64) for hashes in hash_sets], pa.list_(pa.int64())
        )

    large_bucket_texts = build_key_selector(large_buckets.select("doc_id"))(texts)
    shingle_sets = stage(
        large_bucket_texts.select("doc_id", hash_shingles("text").alias("shingles"))
    )
    prefix_index = build_prefix_index(
        shingle_sets, "doc_id", "shingles", minhash.threshold
    )
    return small_buckets.unionByName(
        stage(prefix_index.withColumnRenamed("element", "bucket"))
    )


def _with_bucket_centres(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Join each member to its bucket's center, added as the ``other_*`` columns.

    The center is the member with the fewest unshared shingles (``size - rest``), which enlarge the
    union of any pair it is in. A member that misses the threshold even with this minimum added
    cannot match anything in the bucket and is dropped from it.
    """
    sort_key = expr(
        "struct(size - rest AS own, doc_id AS other_id, rest AS other_rest)"
    )
    buckets = members.groupBy("bucket").agg(
        F.min(sort_key).alias("centre"), count("*").alias("count")
    )
    centers = stage(buckets.filter("count > 1").select("bucket", "count", "centre.*"))
    joined = salted_join(members, centers, ["bucket"], "doc_id", sizes=centers)
    candidates = joined.filter(f"rest >= {minhash.threshold} * (size + own)")
    return candidates.withColumn("other_size", expr("own + other_rest")).drop(
        "own", "count"
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _cross_component_pairs(members: DataFrame) -> DataFrame:
    """Pair members of the same bucket that are in different components, excluding the center."""
    members = members.filter("doc_id <> other_id").drop(
        "other_id", "other_size", "other_rest"
    )
    members = stage(members)
    component_counts = members.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_stats = component_counts.agg(
        F.max(struct("count", "component")).alias("largest"),
        F.sum("count").alias("count"),
    )
    mixed_buckets = stage(bucket_stats.filter("count > largest.count"))
    members = stage(
        salted_join(members, mixed_buckets, ["bucket"], "doc_id", sizes=mixed_buckets)
    )
    minority_members = members.filter("component <> largest.component").selectExpr(
        "bucket",
        "doc_id AS other_id",
        "size AS other_size",
        "rest AS other_rest",
        "component AS other_component",
    )
    pairs = salted_join(
        members, minority_members, ["bucket"], "doc_id", sizes=mixed_buckets
    )
    is_unique_cross_pair = "component <> other_component AND (component = largest.component OR doc_id < other_id)"
    return pairs.filter(is_unique_cross_pair)


def _filter_pairs_by_size(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the distinct pairs whose set sizes allow them to reach the threshold."""
    pairs = candidates.filter(passes_positional_filter(minhash.threshold)).select(
        least(*PAIR_COLUMNS), greatest(*PAIR_COLUMNS)
    )
    return pairs.toDF(*PAIR_COLUMNS).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, signatures: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Filter the staged ``pairs`` by signature pruning, then by exact Jaccard similarity."""
    if pairs.isEmpty():
        return pairs
    degrees = stage(_explode_pair_ids(pairs).groupBy("doc_id").count())
    remaining_pairs = stage(
        _plausible(_join_pair_values(pairs, signatures, degrees), minhash)
    )
    if remaining_pairs.isEmpty():
        return remaining_pairs
    return stage(
        _filter_by_exact_jaccard(
            _join_pair_values(remaining_pairs, texts, degrees), minhash
        )
    )


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array(*PAIR_COLUMNS)).alias("doc_id"))


def _join_pair_values(
    pairs: DataFrame, values: DataFrame, degrees: DataFrame
) -> DataFrame:
    """Join ``(doc_id, value)`` rows to both sides of each pair as ``first`` and ``second``.

    The joins are salted because one id may appear in many pairs.
    """
    values = build_key_selector(_explode_pair_ids(pairs))(values)
    for join_key, salt_col, value_col in zip(
        PAIR_COLUMNS, reversed(PAIR_COLUMNS), ["first", "second"], strict=True
    ):
        key_counts = degrees.toDF(join_key, "count")
        pairs = salted_join(
            pairs,
            values.toDF(join_key, value_col),
            [join_key],
            salt_col,
            sizes=key_counts,
        )
    return pairs


def _plausible(signed_pairs: DataFrame, minhash: MinHash) -> DataFrame:
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            first, second = (
                np.frombuffer(b"".join(batch[side].to_pylist()), np.uint8).reshape(
                    len(batch), -1
                )
                for side in ("first", "second")
            )
            yield batch.select(PAIR_COLUMNS).take(minhash.survivors(first, second))

    return signed_pairs.mapInArrow(prune, "doc_id long, other_id long")


def _filter_by_exact_jaccard(text_pairs: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            intersection_sizes, union_sizes = zip(
                *compute_overlap_sizes(batch["first"], batch["second"], minhash.words)
            )
            yield batch.select(PAIR_COLUMNS).append_column(
                "shared", intersection_sizes
            ).append_column("either", union_sizes)

    schema = "doc_id long, other_id long, shared long, either long"
    overlaps = text_pairs.mapInArrow(compute_overlaps, schema)
    return overlaps.filter(f"shared >= {minhash.threshold} * either").select(
        *PAIR_COLUMNS
    )
