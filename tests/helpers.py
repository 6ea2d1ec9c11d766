"""Test data builders and order-insensitive DataFrame assertions."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from presstone.sources import files
from presstone.sources.literals import create_literal_df


def at(day, hour=0, minute=0):
    """Return a datetime in January 2026."""
    return datetime(2026, 1, day, hour, minute)


def create_df(spark, schema, records):
    """Create a DataFrame from dicts, filling missing fields with null."""
    return create_literal_df(spark, records_to_tuples(records, schema.names), schema)


def records_to_tuples(records, columns):
    return [tuple(record.get(column) for column in columns) for record in records]


def make_sighting(
    link, published_at, loaded_at=at(1), source="bbc", headline="h", body="b"
):
    return {
        "headline": headline,
        "link": link,
        "body": body,
        "published_at": published_at,
        "source": source,
        "loaded_at": loaded_at,
    }


def score(link, value, scored_at=at(2)):
    return {"link": link, "sentiment_score": value, "scored_at": scored_at}


def read_records(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_landed_tables(data_dir):
    tables = ("landed_payloads", "link_lookups", "fetched_pages")
    return [read_records(data_dir, table) for table in tables]


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def assert_records_equal(df, records):
    assert_rows_equal(df, records_to_tuples(records, df.columns))


def assert_rows_equal(df, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sorted((tuple(row) for row in df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def get_final_plan(df):
    """Execute the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_staged_dirs(spark):
    """Return the staging directories currently under the checkpoint directory."""
    paths = files.list_directory(spark, spark.sparkContext.getCheckpointDir())
    return {path for path in paths if "presstone-stage-" in path}


def count_scanned_rows(df, column):
    """Execute the query and return the output row count of the scan that reads ``column``."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    [scan] = (scan for scan in scans if column in scan.schema().fieldNames())
    return scan.metrics().apply("numOutputRows").value()


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]
