"""Helpers for building test inputs and comparing results."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake import schemas

NOW = datetime(2024, 3, 10)
ASSET = {"ticker": "abcusd", "exchange": "North"}


def at(text):
    return datetime.fromisoformat(text)


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts. Missing columns use the value in ASSET, if any, or null."""
    schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [{**ASSET, **row} for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def records(spark, *rows, batch_seq=1):
    """Build a single batch of records, with positions assigned in argument order."""
    defaults = {"batch_seq": batch_seq, "received_at": NOW}
    numbered_rows = [{"pos": pos, **defaults, **row} for pos, row in enumerate(rows)]
    return make_df(spark, schemas.RECORDS, numbered_rows)


def make_bar_series(spark, closes, start="2024-01-01 00:00", step=timedelta(minutes=1)):
    """Build a DataFrame of evenly spaced bars for a single asset."""
    rows = [
        {"ts": at(start) + n * step, "close": float(close)}
        for n, close in enumerate(closes)
    ]
    return make_df(spark, schemas.BARS, rows)


def make_response_body(*entries, **envelope):
    return json.dumps([{**envelope, "priceData": list(entries)}])


def responses(spark, *rows):
    """Build responses from bodies or column dicts, defaulting to HTTP 200 and IDs from 1."""
    row_dicts = [row if isinstance(row, dict) else {"body": row} for row in rows]
    defaults = {"status_code": 200, "fetched_at": NOW}
    numbered_rows = [
        {"request_id": n, **defaults, **row} for n, row in enumerate(row_dicts, start=1)
    ]
    return make_df(spark, schemas.RESPONSES, numbered_rows)


def collect_rows(df, *columns):
    """Collect the rows as a sorted list of tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df, column):
    return [value for (value,) in collect_rows(df, column)]


def assert_same_rows(actual, expected):
    """Assert that two collections of rows match, ignoring order and floating-point rounding."""
    actual, expected = list(actual), list(expected)
    assert len(actual) == len(expected)
    float_columns = {
        n
        for row in actual + expected
        for n, v in enumerate(row)
        if isinstance(v, float)
    }

    def float_columns_last(row):
        order = sorted(range(len(row)), key=float_columns.__contains__)
        return [(row[n] is not None, row[n]) for n in order]

    for actual_row, expected_row in zip(
        *(sorted(rows, key=float_columns_last) for rows in (actual, expected))
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def run_sql(dataset_dir, sql):
    """Run SQL in DuckDB over a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(dataset_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, dataset_dir, sql):
    columns, expected = run_sql(dataset_dir, sql)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)
    return len(expected)


def get_local_path(tree):
    return Path(tree.root.removeprefix("file:"))


def get_file_fingerprints(directory):
    """Map each Parquet file under a directory to its inode and mtime, to detect rewrites."""
    return {
        str(path.relative_to(directory)): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in Path(directory).rglob("*.parquet")
    }
