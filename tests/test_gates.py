"""Tests that data quality checks detect injected violations and failed gates stop a run."""

from dataclasses import replace
from datetime import timedelta

import pytest

from presstone import schemas
from presstone.operators import checks
from presstone.operators.extraction import ExtractionRules
from presstone.operators.freshness import FreshnessThresholds
from presstone.outlets import RSS_FEED
from presstone.plans import gates, publish
from presstone.plans.refresh import CHECKS_LAST_STAGES, RefreshRun
from presstone.scorers import RecordedReplies
from presstone.sources.inputs import InputTables, LandedData
from presstone.sources.literals import create_literal_df
from presstone.sources.tables import Table
from tests.helpers import assert_rows_equal, at, create_df, score, make_sighting
from tests.made_up import response, rss


@pytest.fixture
def faulty(spark):
    rows = [("a", -1.0), ("a", 1.0), ("b", 1.01), ("A", 0.0), (None, None), (None, 0.5)]
    return create_literal_df(spark, rows, "name STRING, value DOUBLE")


@pytest.fixture
def refresh(spark, warehouse):
    items = ({"title": "t", "link": link, "pubDate": "2026-01-05"} for link in "aab")
    landing = LandedData(
        create_df(spark, schemas.PAYLOADS, [response(1, "bbc", rss(*items))]),
        create_df(spark, schemas.LINK_LOOKUPS, []),
        create_df(spark, schemas.FETCHED_PAGES, []),
    )
    rules = ExtractionRules({"bbc": RSS_FEED})
    return RefreshRun(warehouse, landing, lambda prompt: "0.5", at(6), rules)


def test_each_check_type_detects_violations(spark, faulty):
    parent_df = create_literal_df(spark, [("b",), (None,)], "id STRING")
    expected = {
        checks.NotNull("name"): ([(None, None), (None, 0.5)], 2),
        checks.Unique("name"): ([("a", 2)], 1),
        checks.Unique("value"): ([], 0),
        checks.AcceptedValues("name", ("b", "A")): ([("a", 2)], 1),
        checks.Between("value", -1, 1): ([("b", 1.01)], 1),
        checks.Positive("value"): ([("a", -1.0), ("A", 0.0)], 2),
        checks.Relationship("name", parent_df, "id"): ([("a", 2), ("A", 1)], 3),
    }
    for check, (violations, _) in expected.items():
        assert_rows_equal(check.violations(faulty), violations)
    assert_rows_equal(
        checks.quality_report([checks.CheckSuite("t", faulty, [*expected])]),
        [
            ("t", c.column, c.name, n, "fail" if n else "pass")
            for c, (_, n) in expected.items()
        ],
    )


def test_freshness_gate_reports_and_enforces_thresholds(spark, warehouse):
    clock, epsilon = at(10), timedelta(microseconds=1)
    latest_by_source = {
        "a": at(9),
        "b": at(9) - epsilon,
        "c": at(8),
        "d": at(8) - epsilon,
        "e": None,
    }
    records = [
        make_sighting("x", time, source=source)
        for source, time in latest_by_source.items()
    ]
    warehouse.raw.append(create_df(spark, schemas.RAW, records))

    gate_result = gates.run_freshness_gate(
        warehouse, clock, sources=[*latest_by_source, "f"]
    )
    statuses = [row.status for row in gate_result.report.orderBy("source").collect()]
    assert statuses == ["pass", "warn", "warn", "fail", "fail", "fail"]
    with pytest.raises(gates.GateFailure, match="3 failures"):
        gate_result.enforce()
    lenient_thresholds = FreshnessThresholds(fail_after=timedelta(days=3))
    gates.run_freshness_gate(
        warehouse, clock, lenient_thresholds, sources=[*"abcd"]
    ).enforce()
    assert warehouse.freshness_results.read().count() == 6


def test_clean_run_passes_all_stages_and_is_idempotent(warehouse, refresh):
    for _ in range(2):
        report = refresh.run().orderBy("stage_number").collect()
        assert {row.status for row in report} == {"ok"}
        assert [row.row_count for row in report] == [3, 0, 2, 0, 2, 2, 0]
    replace(refresh, clock=at(6, 12)).run()
    assert_rows_equal(publish.reconcile(warehouse), [("bbc", 3, 2, 2, 1, 0.5)])


def test_stale_outlet_blocks_run_until_freshness_gate_passes(warehouse, refresh):
    stale_run = replace(refresh, clock=at(9))
    with pytest.raises(gates.GateFailure, match="freshness") as exc_info:
        stale_run.run()
    statuses = [
        row.status for row in exc_info.value.report.orderBy("stage_number").collect()
    ]
    assert statuses == ["ok", "failed", *["skipped"] * 5]
    written_tables = {
        name for name, table in warehouse.tables.items() if table.exists()
    }
    assert written_tables == {"raw", "payload_quarantine", "freshness_results"}

    replace(stale_run, limits=FreshnessThresholds(fail_after=timedelta(days=9))).run()
    assert (warehouse.raw.read().count(), warehouse.gold_articles.read().count()) == (
        3,
        2,
    )


def test_full_run_does_not_skip_stages_from_partial_run(spark, warehouse, refresh):
    warehouse.raw.append(
        create_df(spark, schemas.RAW, [make_sighting("earlier", at(4))])
    )
    refresh.run(["transform", "score", "gold"])
    refresh.run()
    assert_rows_equal(warehouse.gold_total.read(), [("bbc", 0.5, 3)])


def test_checks_last_run_raises_without_blocking_publish(spark, warehouse, refresh):
    warehouse.scores.append(create_df(spark, schemas.SCORES, [score("a", 5.0)]))
    with pytest.raises(gates.GateFailure, match="check_all"):
        refresh.run(CHECKS_LAST_STAGES)
    assert_rows_equal(warehouse.gold_total.read(), [("bbc", 2.75, 2)])


def test_run_recovers_from_interrupted_commit_on_each_table(
    warehouse, refresh, monkeypatch
):
    original_publish = Table._publish
    interrupted_roots = set()

    def interrupt_once_per_table(table, *args):
        if table.root not in interrupted_roots:
            interrupted_roots.add(table.root)
            raise InterruptedError
        original_publish(table, *args)

    monkeypatch.setattr(Table, "_publish", interrupt_once_per_table)
    while True:
        try:
            refresh.run()
            break
        except InterruptedError:
            continue
    assert len(interrupted_roots) == 11
    assert_rows_equal(publish.reconcile(warehouse), [("bbc", 3, 2, 2, 1, 0.5)])
    assert warehouse.score_attempts.read().count() == 2


def test_quarantine_makes_all_59_checks_pass_on_dirty_data(
    spark, warehouse, awkward_dir
):
    inputs = InputTables(spark, awkward_dir)
    warehouse.raw.point_at(inputs.path("raw_articles"))
    warehouse.scores.point_at(inputs.path("article_scores"))
    scorer = RecordedReplies(inputs.read("model_replies"))
    clock = at(1) + timedelta(days=49)
    RefreshRun(warehouse, inputs.landing(), scorer, clock, quarantine=True).run()

    assert_rows_equal(
        warehouse.check_results.read().groupBy("status").count(), [("pass", 59)]
    )
    reasons = {row.reason for row in warehouse.article_quarantine.read().collect()}
    assert reasons == {
        "null_link",
        "null_headline",
        "undated",
        "unknown_source",
        "shared_link",
    }


def test_rebuilds_only_selected_layers(spark, warehouse):
    warehouse.raw.append(create_df(spark, schemas.RAW, [make_sighting("a", at(1))]))
    publish.rebuild(warehouse, ["silver", "bronze"])
    assert warehouse.silver.read().count() == 1 and not warehouse.gold_daily.exists()
    with pytest.raises(ValueError, match="platinum"):
        publish.rebuild(warehouse, ["platinum"])
