"""Read and write directories of indented JSON array files, the interchange format between stages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, replace, struct, to_json
from pyspark.sql.types import StructType

from listinglake.functions.dates import ISO_MICROSECONDS
from listinglake.sources.storage import StoragePath, observe

# JSON array files are not splittable across tasks, so keep each file small.
RECORDS_PER_FILE = 5_000
JSON_OPTIONS = {
    "pretty": "true",
    "ignoreNullFields": "false",
    "timestampFormat": ISO_MICROSECONDS,
}


def write_json_arrays(rows: DataFrame, path: str) -> int:
    """Write ``rows`` to a new directory as UTF-8 files, one JSON array each, without a shuffle.

    Returns the number of rows written. An empty batch file is always added, so downstream stages
    receive a JSON array even when there are no rows.
    """

    def build_json_arrays(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, RECORDS_PER_FILE):
                records = batch.column(0).slice(offset, RECORDS_PER_FILE).to_pylist()
                yield pa.record_batch(
                    {"value": ["[\n  " + ",\n  ".join(records) + "\n]"]}
                )

    indented_json = replace(to_json(struct("*"), JSON_OPTIONS), lit("\n"), lit("\n  "))
    records_df, observation = observe(
        rows.select(indented_json.alias("record")), written=count("*")
    )
    arrays_df = records_df.mapInArrow(build_json_arrays, "value string")
    arrays_df.write.option("maxRecordsPerFile", 1).text(path)
    StoragePath(rows.sparkSession, f"{path}/empty-batch.json").create("[]")
    return observation.get["written"]


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all JSON array files in a directory with ``schema``, failing on malformed records."""
    return spark.read.json(
        path, schema, multiLine=True, mode="FAILFAST", encoding="UTF-8"
    )


def read_json_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read the elements of all JSON array files as ``(record_id, payload)`` rows for validation.

    A file that is not a JSON array becomes a single payload, so it is rejected during validation
    instead of being silently dropped.
    """
    files_df = spark.read.text(path, wholetext=True).filter("value <> ''")
    elements_df = files_df.selectExpr(
        "_metadata.file_name AS file_name",
        "posexplode(coalesce(from_json(value, 'array<string>'), array(value))) AS (pos, payload)",
    )
    return elements_df.selectExpr("xxhash64(file_name, pos) AS record_id", "payload")
