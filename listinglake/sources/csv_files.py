"""Spreadsheet-compatible CSV exports that round-trip without data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from listinglake.sources.versions import VersionStore

CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
# Nulls are written as empty fields and empty strings as "". The reader can only distinguish them
# when given a non-empty null marker; this one does not occur in text.
NULL_MARKER = "\0"


def publish_csv(df: DataFrame, location: str, report_column: str) -> DataFrame:
    """Replace the reports at ``location``, partitioned by ``report_column``, and read them back."""
    spark = df.sparkSession
    reports = df.withColumn("report", col(report_column)).hint("rebalance", "report")
    with VersionStore(spark, location).writing() as path:
        reports.write.partitionBy("report").csv(
            path,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **CSV_OPTIONS,
        )
    return spark.read.csv(
        path,
        df.schema,
        multiLine=True,
        nullValue=NULL_MARKER,
        mode="FAILFAST",
        **CSV_OPTIONS,
    ).drop("report")
