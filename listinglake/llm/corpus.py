"""Read corpus tables and filter documents by keep/drop decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, sha2, struct

from listinglake.operators.grouping import join_null_safe
from listinglake.operators.joins import prepare_key_filter, exclude_keys
from listinglake.session import configure
from listinglake.sources.storage import stage_with_metrics

ROW_KEYS = ["doc_id", "text_sha256"]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``data_dir``."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def filter_kept_documents(
    docs: DataFrame,
    decisions: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, whose ``(doc_id, kept)`` decision is true.

    Rows are deduplicated by id and text, treating null text as empty. If ``decisions`` has a
    ``text_sha256`` column, it distinguishes texts that share an id; otherwise all of them are kept
    if any is. Id matching is null-safe. Regardless of how many rows are dropped, few retained rows
    are shuffled until the Bloom filter in ``exclude_keys`` saturates.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    affected_ids, metrics = stage_with_metrics(
        decisions_by_id.filter("NOT kept OR n > 1"), repeated=count_if("kept")
    )
    unaffected_df = exclude_keys(docs, docs[id_col], affected_ids.select("doc_id"))
    if not metrics["repeated"]:
        return unaffected_df
    keyed_df = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        sha2(coalesce(docs[text_col], lit("")), 256).alias("text_sha256"),
        struct("*").alias("row"),
    )
    duplicates_df = join_null_safe(
        keyed_df,
        prepare_key_filter(affected_ids.filter("kept")),
        ["doc_id"],
        "left_semi",
    )
    if "text_sha256" in decisions.columns:
        duplicates_df = join_null_safe(
            duplicates_df, decisions.filter("kept"), ROW_KEYS, "left_semi"
        )
    return unaffected_df.union(duplicates_df.dropDuplicates(ROW_KEYS).select("row.*"))
