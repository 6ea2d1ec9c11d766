"""Test that every built-in query runs on empty tables."""

import inspect

import pytest

from presstone.queries import (
    estimates,
    ingestion,
    loads,
    quality,
    runs,
    scores,
    streams,
    tone,
)

# These queries report on a predefined list, so they return rows even for empty input.
FIXED_ROW_COUNTS = {
    "refresh_all": 7,
    "refresh_resume": 7,
    "source_freshness": 6,
    "quality_report_silver": 36,
    "quality_report_gold": 23,
    "quality_report": 59,
}


def discover_queries():
    for module in (estimates, ingestion, loads, quality, runs, scores, streams, tone):
        for name, query in inspect.getmembers(module, inspect.isfunction):
            num_required_args = query.__code__.co_argcount - len(
                query.__defaults__ or ()
            )
            if (
                query.__module__ == module.__name__
                and not name.startswith("_")
                and num_required_args == 2
            ):
                yield query


@pytest.mark.parametrize("query", list(discover_queries()))
def test_no_input_rows(spark, empty_dir, query):
    assert len(query(spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        query.__name__, 0
    )
