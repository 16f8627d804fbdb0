"""Preprocess raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous stage and is materialized as Parquet before the
next one starts. All stages except the last preserve the columns of ``documents``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from listinglake.llm.corpus import read_corpus_table
from listinglake.llm.exact_dedup import drop_exact_duplicates
from listinglake.llm.language import fit_language_model
from listinglake.llm.near_dedup import drop_near_duplicates
from listinglake.llm.packing import pack_documents, explode_sequence_pieces
from listinglake.llm.pii import redact_pii
from listinglake.llm.queries import TOKENIZER
from listinglake.llm.tokenizing import DocumentTokenizer, resolve_tokenizer_path
from listinglake.session import build_session, configure
from listinglake.sources.storage import new_output_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents and drop rows it cannot confidently classify.

    Rows whose text is null or has no letters are dropped. If there are no labels, all rows are
    dropped. Documents with a null or incorrect ``lang`` are also classified by their text, and
    retained rows are not modified.
    """
    configure(spark)
    return docs.filter(~fit_language_model(docs).identify(docs["text"])["rejected"])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the smallest ID per group.

    Null text is treated as an empty string.
    """
    configure(spark)
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each cluster.

    Documents are clustered using a similarity threshold of 0.8 on five-word shingles. Rows with a
    null ID or no words are never matched and are always retained.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``.

    Null text remains null.
    """
    configure(spark)
    return docs.withColumn("text", redact_pii("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2,048-token sequences.

    Returns one row per document piece, with its binary-encoded token ``ids`` and its position in
    the sequence. The pieces of each sequence are stored contiguously and in order. Null or empty
    text produces only the end-of-document token.
    """
    configure(spark)
    tokenizer = DocumentTokenizer.from_file(resolve_tokenizer_path(TOKENIZER), end_id=1)
    return explode_sequence_pieces(pack_documents(docs, tokenizer)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all pipeline stages on ``documents`` and return the packed output.

    Each stage is written to a subdirectory with its name under a new ``output_dir``. Long texts
    are not truncated, and extra columns are passed through until the packing stage. Empty input
    produces an empty result.
    """
    output_dir = output_dir or new_output_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        stage_df = stage_fn(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
