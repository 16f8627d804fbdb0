"""Read and write a corpus as bit-packed token files, ordered by document id, with a manifest.

Tasks write directly to any filesystem that PyArrow supports (a shared mount, HDFS, S3 or GCS),
using unique file names for each attempt. Spark commits the manifest, and readers only open the
files it lists, so orphaned files from failed or retried tasks are never visible to them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listinglake.llm.bit_packing import TokenFileReader, TokenFileWriter
from listinglake.llm.columns import TOKEN_ID_DTYPE, sanitize_text
from listinglake.llm.tokenizing import DocumentTokenizer
from listinglake.operators.ordered import SUM, RunningAggregate, with_running_aggregates
from listinglake.session import register_module_by_value
from listinglake.sources.storage import StoragePath

register_module_by_value(__name__)

MANIFEST_SCHEMA = """file string, part int, number int, first_doc_id bigint, last_doc_id bigint,
    documents bigint, n_tokens bigint, bits int"""
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, ids binary"
DOCUMENTS_PER_FILE = 2_000_000
IDS_PER_READ = 1 << 18


def write_token_files(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    location: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    ids_per_file: int = 1 << 28,
) -> None:
    """Tokenize and write all documents in id order. ``location`` must not already hold a corpus.

    Files roll over at document boundaries, so a long document is never split. Null or empty text
    is written as just the end-of-document token. Rows with a null id come first, and rows with
    duplicate ids are all written, ordered by text. Other columns are ignored, and empty input
    produces an empty manifest.
    """
    bit_width = max(1, tokenizer.largest_id().bit_length())
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))
    tokens_dir = StoragePath(docs.sparkSession, location) / "tokens"
    tokens_dir.make_folder()
    uri = tokens_dir.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        documents = tokenizer.documents(batches)
        for file_index, first_doc in enumerate(documents):
            file_name = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.bin"
            with fs.open_output_stream(f"{path}/{file_name}") as sink:
                writer = TokenFileWriter(sink, bit_width)
                for doc_id, token_ids in chain([first_doc], documents):
                    writer.add(doc_id, token_ids)
                    if (
                        writer.n_tokens >= ids_per_file
                        or len(writer.doc_ids) >= DOCUMENTS_PER_FILE
                    ):
                        break
                writer.finish()
            entry = (
                file_name,
                partition_id,
                file_index,
                first_doc[0],
                doc_id,
                len(writer.doc_ids),
                writer.n_tokens,
                bit_width,
            )
            yield pa.record_batch([[value] for value in entry], schema=schema)

    # Sort before tokenizing: range partitioning evaluates its input twice, once for sampling.
    sorted_df = docs.select(docs[id_col].cast("long"), docs[text_col]).toDF(
        "doc_id", "text"
    )
    sorted_df = sorted_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    manifest = sorted_df.withColumn("text", sanitize_text("text")).mapInArrow(
        write_partition, MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{location}/manifest")


def read_token_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per token file, where ``start`` is the file's global token offset."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{location}/manifest")
    cumulative_df = with_running_aggregates(
        manifest,
        ["bits"],
        ["part", "number"],
        {"start": RunningAggregate(SUM, "n_tokens")},
    )
    return cumulative_df.withColumn("start", expr("start - n_tokens"))


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Return ``(doc_id, start, ids)`` per stored document; ``start`` is its global token offset."""
    uri = (StoragePath(spark, location) / "tokens").uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                yield from _read_document_batches(
                    TokenFileReader(source), entry["start"]
                )

    manifest = read_token_manifest(spark, location).select("file", "start")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, DOCUMENT_SCHEMA
    )


def _read_document_batches(
    reader: TokenFileReader, token_offset: int
) -> Iterator[pa.RecordBatch]:
    start = 0
    while start < len(reader.doc_ids):
        target_end = np.searchsorted(
            reader.doc_bounds, reader.doc_bounds[start] + IDS_PER_READ
        )
        end = min(int(target_end), len(reader.doc_ids))
        bounds = reader.doc_bounds[start : end + 1]
        offsets = ((bounds - bounds[0]) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(reader.read(bounds[0], bounds[-1])),
        ]
        null_id_mask = np.arange(start, end) < reader.unnamed
        yield pa.record_batch(
            {
                "doc_id": pa.array(reader.doc_ids[start:end], mask=null_id_mask),
                "start": bounds[:-1] + token_offset,
                "ids": pa.Array.from_buffers(pa.binary(), end - start, buffers),
            }
        )
        start = end
