"""The star schema for BI tools: three fact tables and four dimensions.

Surrogate keys are hashes of the dimension attributes, so they are stable across rebuilds. Facts
compute their keys directly, avoiding a dimension join that a common make would skew. If two
members' hashes ever collide, the pre-commit integrity check rejects the write.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from listinglake.schemas import SILVER, SNAPSHOT_KEYS
from listinglake.session import run_concurrently
from listinglake.sources.storage import checkpoint, new_output_path
from listinglake.sources.tables import read_tables
from listinglake.sources.versions import VersionStore

# The attributes of each dimension, sourced from a snapshot's silver_parts row.
DIMENSION_ATTRIBUTES = {
    "product": ["product_name", "item_condition"],
    "vehicle": ["make", "model", "model_code"],
    "marketplace": ["host"],
}
DIMENSIONS = [*DIMENSION_ATTRIBUTES, "date"]
FACTS = ["fact_listing", "fact_price", "fact_shipping"]
HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
SCRAPE_DATE = "to_date(scraped_at) AS scrape_date"
DATE_KEY = "year(scrape_date) * 10000 + month(scrape_date) * 100 + day(scrape_date) AS date_key"
QUARTER = "trunc(scrape_date, 'quarter') AS quarter_start"


def build_star_tables(
    parts: DataFrame, prices: DataFrame, shipping: DataFrame
) -> dict[str, DataFrame]:
    """Build the seven fact and dimension tables, keyed by name.

    Facts without a silver_parts row reference unknown (all-null) dimension members. Columns
    outside the silver schema become fact measures.
    """
    measure_cols = [
        name for name in parts.columns if name not in SILVER["silver_parts"].names
    ]
    attribute_cols = [
        name for columns in DIMENSION_ATTRIBUTES.values() for name in columns
    ]
    enriched_df = parts.withColumn(
        "host", expr(f"nullif(regexp_extract(url, r'{HOST_PATTERN}', 1), '')")
    )
    key_exprs = {f"{name}_key": _surrogate_key(name) for name in DIMENSION_ATTRIBUTES}
    keyed_df = enriched_df.withColumns(key_exprs)
    fallback_exprs = {
        f"{name}_key": coalesce(f"{name}_key", _unknown_member_key(name))
        for name in DIMENSION_ATTRIBUTES
    }

    def add_dimension_keys(df: DataFrame) -> DataFrame:
        return df.join(
            keyed_df.select(*SNAPSHOT_KEYS, *key_exprs), SNAPSHOT_KEYS, "left"
        ).withColumns(fallback_exprs)

    facts = {
        "fact_listing": keyed_df.select(
            "id", *SNAPSHOT_KEYS, "people_viewing", *measure_cols, *key_exprs
        ),
        "fact_price": add_dimension_keys(prices),
        "fact_shipping": add_dimension_keys(shipping),
    }
    tables = {
        name: df.selectExpr("*", SCRAPE_DATE).selectExpr(*df.columns, DATE_KEY, QUARTER)
        for name, df in facts.items()
    }

    snapshot_keys_df = prices.select(SNAPSHOT_KEYS).union(
        shipping.select(SNAPSHOT_KEYS)
    )
    orphan_dates_df = (
        snapshot_keys_df.join(parts, SNAPSHOT_KEYS, "left_anti")
        .selectExpr(SCRAPE_DATE)
        .distinct()
    )
    members_df = enriched_df.selectExpr(SCRAPE_DATE, *attribute_cols)
    dim_source_df = members_df.unionByName(
        checkpoint(orphan_dates_df), allowMissingColumns=True
    )
    for dimension, columns in DIMENSION_ATTRIBUTES.items():
        distinct_df = dim_source_df.select(columns).distinct()
        tables[f"dim_{dimension}"] = distinct_df.select(
            _surrogate_key(dimension), *columns
        )
    dates_df = dim_source_df.select("scrape_date").distinct()
    tables["dim_date"] = dates_df.selectExpr(
        DATE_KEY,
        "scrape_date",
        "trunc(scrape_date, 'week') AS week_start",
        "trunc(scrape_date, 'month') AS month_start",
        QUARTER,
    )
    return tables


def write_star(tables: Mapping[str, DataFrame], location: str) -> dict[str, DataFrame]:
    """Write the tables as one version, with facts partitioned by quarter, and read them back.

    The version is committed only if every fact key has exactly one dimension row.
    """
    spark = tables["dim_date"].sparkSession
    with VersionStore(spark, location).writing() as path:

        def write_table(name: str) -> DataFrame:
            partition_cols = ["quarter_start"] if name in FACTS else None
            tables[name].write.parquet(f"{path}/{name}", partitionBy=partition_cols)
            return spark.read.schema(tables[name].schema).parquet(f"{path}/{name}")

        written_tables = run_concurrently(spark, write_table, tables)
        if violation := find_integrity_violations(written_tables).first():
            raise ValueError(f"The star is inconsistent, for example at {violation}.")
    return written_tables


def find_integrity_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the fact and dimension keys that do not match exactly one dimension row."""
    stack_args = ", ".join(f"'{name}', string({name}_key)" for name in DIMENSIONS)
    fact_key_dfs = [
        tables[fact].selectExpr(
            f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, key)", "0 AS n"
        )
        for fact in FACTS
    ]
    dim_key_dfs = [
        tables[f"dim_{name}"].selectExpr(f"'{name}'", f"string({name}_key)", "1")
        for name in DIMENSIONS
    ]
    grouped_keys = reduce(DataFrame.union, fact_key_dfs + dim_key_dfs).groupBy(
        "dimension", "key"
    )
    return grouped_keys.agg(F.sum("n").alias("members")).filter("members <> 1")


def quarterly_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate each fact table's row count and the price total by quarter, make and product."""
    grain = ["quarter_start", "vehicle_key", "product_key"]
    facts_df = (
        tables["fact_price"]
        .selectExpr(
            *grain, "0 AS snapshots", "1 AS price_rows", "0 AS quotes", "current_price"
        )
        .union(tables["fact_listing"].selectExpr(*grain, "1", "0", "0", "NULL"))
        .union(tables["fact_shipping"].selectExpr(*grain, "0", "0", "1", "NULL"))
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("snapshots", "price_rows", "quotes")
    ]
    return (
        facts_df.groupBy(grain)
        .agg(*sum_exprs, F.sum("current_price").alias("price_sum"))
        .join(tables["dim_vehicle"], "vehicle_key")
        .join(tables["dim_product"], "product_key")
        .groupBy("quarter_start", "make", "product_name")
        .agg(*sum_exprs, F.sum("price_sum").cast("decimal(22,2)").alias("price_sum"))
    )


def _surrogate_key(dimension: str) -> Column:
    return _hash_values(DIMENSION_ATTRIBUTES[dimension]).alias(f"{dimension}_key")


def _unknown_member_key(dimension: str) -> Column:
    return _hash_values(["string(NULL)"] * len(DIMENSION_ATTRIBUTES[dimension]))


def _hash_values(values: list[str]) -> Column:
    """Hash SQL expressions with a null indicator for each, since ``xxhash64`` skips nulls."""
    return expr(
        f"xxhash64({', '.join(f'isnull({value}), {value}' for value in values)})"
    )


def star_schema_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build, validate and write the star schema, then return quarterly totals read from it."""
    silver_dfs = read_tables(
        spark, data_dir, "silver_parts", "silver_prices", "silver_shipping"
    )
    tables = write_star(
        build_star_tables(*silver_dfs), location or new_output_path(spark, "star")
    )
    return quarterly_totals(tables)
