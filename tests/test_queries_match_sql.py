"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

from datetime import date
from importlib import import_module

import pytest

from presstone.queries import tone
from tests.helpers import assert_matches_sql

MODULES = ("ingestion", "loads", "quality", "runs", "scores", "streams", "tone")


def discover_queries_with_sql():
    for module in MODULES:
        queries = import_module(f"presstone.queries.{module}")
        for name, sql in vars(import_module(f"presstone.queries.{module}_sql")).items():
            if name.isupper() and callable(
                query := getattr(queries, name.lower(), None)
            ):
                yield pytest.param(query, sql, id=name.lower())


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_daily_report_is_sorted_by_date_desc_then_outlet(spark, sample_dir):
    rows = tone.sentiment_by_source_daily(spark, sample_dir).collect()
    by_outlet = sorted(rows, key=lambda row: row.source)
    assert rows == sorted(
        by_outlet, key=lambda row: row.article_date or date.min, reverse=True
    )
