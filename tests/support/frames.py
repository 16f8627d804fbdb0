"""Helpers for building small test tables and comparing results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from listinglake.schemas import BRONZE, INPUTS, SILVER, TABLES

INPUT_TABLES = [*INPUTS, *BRONZE, *SILVER]


def make_timestamp(days=0.0, **kwargs):
    """Return a timestamp at the given offset from 2026-03-01."""
    return datetime(2026, 3, 1) + timedelta(days=days, **kwargs)


def make_arrow_table(name, rows):
    """Build table ``name`` from dicts. Missing columns are null; ids default to the row number."""
    rows_with_ids = [{"id": row_id, **row} for row_id, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(rows_with_ids, to_arrow_schema(TABLES[name]))


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def collect_dicts(result):
    """Collect a DataFrame or Arrow table as dicts with naive UTC timestamps."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return _strip_timezone(arrow_table.to_pylist(maps_as_pydicts="strict"))


def _strip_timezone(value):
    if isinstance(value, list):
        return list(map(_strip_timezone, value))
    if isinstance(value, dict):
        return {key: _strip_timezone(item) for key, item in value.items()}
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def stored(data_dir, name):
    return collect_dicts(pq.read_table(f"{data_dir}/{name}.parquet"))


def run_sql(data_dir, statement):
    """Run SQL in an in-process DuckDB with the input tables as views and return the rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return collect_dicts(connection.sql(statement).to_arrow_table())


def select_columns(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


def drop_columns(rows, *columns):
    return [{k: v for k, v in row.items() if k not in columns} for row in rows]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing doubles to nine significant digits."""
    actual = actual if isinstance(actual, list) else collect_dicts(actual)
    assert len(actual) == len(expected)
    float_cols = {k for row in actual for k, v in row.items() if isinstance(v, float)}

    def sort_key(row):
        exact_values = [repr(row[k]) for k in sorted(row) if k not in float_cols]
        return exact_values, [
            (row[k] is None, round(row[k] or 0, 6)) for k in sorted(float_cols)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        within_tolerance = {
            k: expected_row[k]
            for k in float_cols
            if None not in (actual_row[k], expected_row[k])
            and math.isclose(
                actual_row[k], expected_row[k], rel_tol=1e-9, abs_tol=1e-12
            )
        }
        assert actual_row | within_tolerance == expected_row


def get_physical_plan(df, capsys):
    """Return the physical plan of a DataFrame as text."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
