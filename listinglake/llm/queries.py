"""Queries that run each corpus operator on a full table in a data directory, with output digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    log1p,
    sha2,
    size,
    transform,
)

from listinglake.llm.bpe import BytePairCodec
from listinglake.llm.columns import token_id_count
from listinglake.llm.corpus import read_corpus_table
from listinglake.llm.embedding_dedup import find_embedding_duplicates
from listinglake.llm.exact_dedup import find_exact_duplicates
from listinglake.llm.language import fit_language_model
from listinglake.llm.minhash import MinHash
from listinglake.llm.near_dedup import find_near_duplicates
from listinglake.llm.packing import pack_documents, explode_sequence_pieces
from listinglake.llm.pii import BASE_KINDS, find_pii_spans
from listinglake.llm.quality import document_statistics, fit_quality_model
from listinglake.llm.sharding import assign_shards
from listinglake.llm.token_files import read_token_files, write_token_files
from listinglake.llm.tokenizing import DocumentTokenizer, resolve_tokenizer_path
from listinglake.sources.storage import new_output_path, stage
from listinglake.sources.tables import spread

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# The DuckDB SQL equivalent of exact_duplicate_groups.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, at 0.85 similarity on five-word shingles."""
    docs = spread(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    return find_near_duplicates(docs, MinHash(threshold=0.85))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of equal byte size, clustered by language, source and length."""
    dimensions = ["lang", "source", log1p("n_chars")]
    assignments = assign_shards(read_corpus_table(spark, data_dir), dimensions, shards)
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the base kinds, plus all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    docs = read_corpus_table(spark, data_dir)
    return docs.select("doc_id", find_pii_spans("text").alias("found")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using dictionaries trained with one third held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(1, of=3)
    model = fit_language_model(docs.filter(~held_out))
    predictions = spread(docs.select("doc_id", "text")).withColumn(
        "found", model.identify("text")
    )
    return predictions.select(
        "doc_id",
        held_out,
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document piece."""
    tokenizer = DocumentTokenizer.from_file(
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir), end_id=1
    )
    pieces = explode_sequence_pieces(
        pack_documents(read_corpus_table(spark, data_dir), tokenizer)
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_quality(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Score every document's quality, using a model trained with one fifth of labels held out."""
    docs = spread(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    features = stage(
        docs.select("doc_id", document_statistics("text").alias("statistics"))
    )
    held_out = _is_held_out(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit_quality_model(features.join(labels.filter(~held_out), "doc_id"))
    scores = features.select(
        "doc_id", held_out, model.score("statistics").alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= min_score).cast("int"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec.from_file(
        resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    docs = spread(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    return docs.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        token_id_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to bit-packed token files, then read back a summary row per document."""
    location = location or new_output_path(spark, "tokens")
    tokenizer = DocumentTokenizer.from_file(
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir), end_id=2
    )
    write_token_files(read_corpus_table(spark, data_dir), tokenizer, location)
    return read_token_files(spark, location).select(
        "doc_id",
        "start",
        token_id_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count and connected component, at 0.9 cosine similarity."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir), keep="largest")


def _is_held_out(fold: int, of: int) -> Column:
    """Flag documents in the holdout fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
