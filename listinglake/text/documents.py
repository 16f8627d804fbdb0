"""Tokenization and TF-IDF vectorization of listing text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    count,
    explode,
    expr,
    xxhash64,
)

from listinglake.functions.text import tokens
from listinglake.operators.joins import salted_join
from listinglake.snapshots import get_latest_parts
from listinglake.sources.storage import checkpoint, checkpoint_with_metrics, stage

DOCUMENT_COLUMNS = ["title", "make", "model", "description"]


class Corpus(NamedTuple):
    """A TF-IDF vocabulary and its document vectors, both materialized.

    ``vocabulary`` holds each hashed ``term``, its document frequency (``documents``) and ``idf``.
    ``vectors`` holds each ``ref_no`` and its ``terms``: L2-normalized ``(term, weight)`` pairs.
    """

    vocabulary: DataFrame
    vectors: DataFrame


def documents(parts: DataFrame) -> DataFrame:
    """Return the ``tokens`` of each listing's latest title, make, model and description."""
    text = concat_ws(" ", *DOCUMENT_COLUMNS)
    return get_latest_parts(parts, *DOCUMENT_COLUMNS).select(
        "ref_no", tokens(text).alias("tokens")
    )


def tokenize_keywords(searches: DataFrame) -> DataFrame:
    """Return one row per saved search and distinct keyword ``token``."""
    return searches.select(
        "search_id", explode(array_distinct(tokens("keywords"))).alias("token")
    )


def compute_tf_idf(docs: DataFrame) -> Corpus:
    """Compute TF-IDF as ``(1 + ln f) * ln(N / n)``, omitting documents with no nonzero weight."""
    # Append one empty sentinel token per document to count documents in the same pass.
    occurrences = docs.selectExpr(
        "ref_no", "explode(array_append(tokens, '')) AS token"
    )
    term_counts, metrics = checkpoint_with_metrics(
        occurrences.groupBy("ref_no", xxhash64("token").alias("term")).count(),
        size=expr("count_if(term = xxhash64(''))"),
    )
    vocabulary = stage(
        term_counts.groupBy("term")
        .agg(count("*").alias("documents"))
        .filter(f"documents < {metrics['size']}")
        .withColumn("idf", expr(f"ln({metrics['size']} / documents)"))
    )
    normalize_expr = (
        "transform(terms, t -> struct(t.term, t.weight / norm AS weight)) AS terms"
    )
    doc_frequencies = vocabulary.withColumnRenamed("documents", "count")
    vectors = (
        salted_join(term_counts, vocabulary, ["term"], "ref_no", sizes=doc_frequencies)
        .withColumn("weight", expr("(1 + ln(count)) * idf"))
        .groupBy("ref_no")
        .agg(
            expr("sort_array(collect_list(struct(term, weight))) AS terms"),
            expr("sqrt(sum(weight * weight)) AS norm"),
        )
        .selectExpr("ref_no", normalize_expr)
    )
    return Corpus(vocabulary, checkpoint(vectors))
