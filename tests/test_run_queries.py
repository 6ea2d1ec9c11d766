"""Compare end-to-end pipeline runs with a row-by-row reference implementation."""

from collections import Counter
from datetime import timedelta
from operator import itemgetter

import pytest

from presstone.outlets import OUTLETS
from presstone.plans.gates import GateFailure
from presstone.plans.refresh import StageResult, RefreshRun
from presstone.queries import runs
from presstone.queries.scenario import RUN_CLOCK
from tests import by_hand
from tests.helpers import assert_rows_equal, read_landed_tables, read_records

REQUIRED_COLUMNS = ("link", "headline", "published_at")


def run_reference_pipeline(data_dir, quarantine=False):
    def apply_quarantine(rows):
        valid_rows = (
            r
            for r in rows
            if r["source"] in OUTLETS and None not in map(r.get, REQUIRED_COLUMNS)
        )
        return list(valid_rows) if quarantine else rows

    history = read_records(data_dir, "raw_articles")
    scores = read_records(data_dir, "article_scores")
    raw = history + list(by_hand.extract_all(*read_landed_tables(data_dir)))
    high_water_marks = by_hand.get_high_water_marks(raw)
    assert all(
        RUN_CLOCK - high_water_marks[source] <= timedelta(hours=48)
        for source in OUTLETS
    )

    bronze = by_hand.deduplicate_sightings(apply_quarantine(history))
    bronze |= by_hand.deduplicate_sightings(
        by_hand.candidates(bronze, apply_quarantine(raw))
    )
    silver = list(bronze.values())
    if quarantine:
        article_groups = by_hand.group_records(silver, "link").values()
        silver = [
            min(rows, key=lambda r: (by_hand.recency_sort_key(r), r["source"]))
            for rows in article_groups
        ]
        valid_scores = [
            r
            for r in scores
            if None not in r.values() and abs(r["sentiment_score"]) <= 1
        ]
        score_groups = by_hand.group_records(valid_scores, "link").values()
        scores = [
            min(rows, key=itemgetter("scored_at", "sentiment_score"))
            for rows in score_groups
        ]
    scores += list(
        by_hand.new_scores(silver, scores, read_records(data_dir, "model_replies"))
    )
    gold = list(by_hand.scored_articles(silver, scores))
    layers = {"raw": raw, "bronze": list(bronze.values()), "silver": silver}
    return {**layers, "scores": scores, "gold_articles": gold}


def failing_article_checks(rows):
    link_counts = Counter(row["link"] for row in rows if row["link"] is not None)
    null_failures = sum(
        any(row[column] is None for row in rows) for column in REQUIRED_COLUMNS
    )
    return (
        null_failures
        + (max(link_counts.values()) > 1)
        + any(r["source"] not in OUTLETS for r in rows)
    )


def test_gated_run_stops_when_silver_checks_fail(spark, data_dir):
    tables = run_reference_pipeline(data_dir)
    silver = tables["silver"]
    appended_count = len(tables["raw"]) - len(read_records(data_dir, "raw_articles"))
    per_outlet = (
        [row for row in silver if row["source"] == source] for source in OUTLETS
    )
    assert_rows_equal(
        runs.refresh_all(spark, data_dir),
        [
            (1, "extract", "ok", appended_count),
            (2, "freshness", "ok", 0),
            (3, "transform", "ok", len(silver)),
            (
                4,
                "check_silver",
                "failed",
                sum(map(failing_article_checks, [silver, *per_outlet])),
            ),
            (5, "score", "skipped", None),
            (6, "gold", "skipped", None),
            (7, "check_gold", "skipped", None),
        ],
    )


def test_checks_last_run_publishes_daily_report(spark, data_dir):
    expected = by_hand.report(
        run_reference_pipeline(data_dir)["gold_articles"], "source", "article_date"
    )
    assert_rows_equal(runs.refresh_checks_last(spark, data_dir), expected)


def test_run_with_quarantine_publishes_clean_totals(spark, data_dir):
    expected = by_hand.report(
        run_reference_pipeline(data_dir, quarantine=True)["gold_articles"], "source"
    )
    assert_rows_equal(runs.refresh_with_quarantine(spark, data_dir), expected)


def test_run_with_quarantine_raises_on_check_failure(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        RefreshRun, "check_silver", lambda run: StageResult("failed", 1)
    )
    with pytest.raises(GateFailure, match="check_silver"):
        runs.refresh_with_quarantine(spark, awkward_dir)


def test_single_outlet_run_scores_after_publishing(spark, data_dir):
    history, scores = (
        read_records(data_dir, name) for name in ("raw_articles", "article_scores")
    )
    extracted = list(
        by_hand.extract_entries(read_records(data_dir, "landed_payloads"), "guardian")
    )
    bronze = by_hand.deduplicate_sightings(history)
    bronze |= by_hand.deduplicate_sightings(
        by_hand.candidates(bronze, history + extracted)
    )
    silver = list(bronze.values())
    replies = read_records(data_dir, "model_replies")
    gold = list(by_hand.scored_articles(silver, scores))
    totals = {
        source: (count, mean) for source, mean, count in by_hand.report(gold, "source")
    }
    new_scores_by_link = {
        r["link"]: r["sentiment_score"]
        for r in by_hand.new_scores(silver, scores, replies)
    }
    expected = []
    for (source,), rows in by_hand.group_records(silver, "source").items():
        new_scores = [
            new_scores_by_link[row["link"]]
            for row in rows
            if row["link"] in new_scores_by_link
        ]
        load_counts = (len(extracted) if source == "guardian" else 0, len(rows))
        score_stats = (
            len(new_scores),
            sum(new_scores) / len(new_scores) if new_scores else None,
        )
        expected.append(
            (source, *load_counts, *totals.get(source, (0, None)), *score_stats)
        )
    assert_rows_equal(runs.refresh_one_outlet(spark, data_dir), expected)


def test_resumed_run_matches_uninterrupted_run(spark, data_dir):
    tables = run_reference_pipeline(data_dir)
    gold = tables["gold_articles"]
    links = {
        name: {row["link"] for row in rows} - {None} for name, rows in tables.items()
    }
    expected = [
        *((name, len(rows), len(links[name])) for name, rows in tables.items()),
        (
            "gold_daily",
            len(by_hand.group_records(gold, "source", "article_date")),
            None,
        ),
        ("gold_total", len(by_hand.group_records(gold, "source")), None),
    ]
    assert_rows_equal(runs.refresh_resume(spark, data_dir), expected)
