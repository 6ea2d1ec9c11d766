"""Tests that incremental merges read and update only the affected days."""

import pytest

from presstone import schemas
from presstone.operators.score_audits import scores_in_time
from presstone.plans import upkeep
from presstone.plans.upkeep import merge_daily_report
from tests.helpers import assert_rows_equal, at, create_df, score, make_sighting


def day(day_of_month, mean_score, article_count):
    return "bbc", day_of_month and at(day_of_month).date(), mean_score, article_count


@pytest.fixture
def merge(spark, warehouse):
    def merge_batch(load_id, sightings=(), scores=()):
        batch = create_df(spark, schemas.SIGHTINGS, sightings), create_df(
            spark, schemas.SCORES, scores
        )
        merge_daily_report(warehouse, *batch, load_id)

    published_at_by_link = {"quiet": at(1), "moved": at(2), "rescored": at(3)}
    merge_batch(
        "history",
        [
            make_sighting(link, published_at)
            for link, published_at in published_at_by_link.items()
        ],
        [score(link, 0.5) for link in (*published_at_by_link, "ahead of its article")],
    )
    return merge_batch


def test_merge_writes_only_affected_days_and_deletes_empty_days(warehouse, merge):
    sightings = [
        make_sighting("moved", at(4)),
        make_sighting("ahead of its article", at(4)),
    ]
    changed_rows = [day(3, 0.75, 2), day(4, 0.5, 2)]
    for _ in range(2):
        merge("arrivals", sightings, [score("rescored", 1.0)])
        assert_rows_equal(warehouse.gold_daily.loaded("arrivals"), changed_rows)
        assert_rows_equal(warehouse.gold_daily.read(), [day(1, 0.5, 1), *changed_rows])


def test_undated_sighting_permanently_moves_article_to_null_date(warehouse, merge):
    merge("undated", [make_sighting("moved", None)])
    merge("dated again", [make_sighting("moved", at(9))], [score("moved", None)])
    assert_rows_equal(
        warehouse.gold_daily.read(), [day(1, 0.5, 1), day(None, 0.5, 2), day(3, 0.5, 1)]
    )


def test_late_arriving_batch_reads_only_scores_for_affected_days(
    spark, warehouse, monkeypatch
):
    links_per_call = []

    def spy(articles, scores, deadline):
        links_per_call.append(sorted(row.link for row in scores.collect()))
        return scores_in_time(articles, scores, deadline)

    monkeypatch.setattr(upkeep, "scores_in_time", spy)
    scores_df = create_df(
        spark, schemas.SCORES, [score("late", 0.1, at(3)), score("new", 0.2, at(21))]
    )
    for link, seen_at, new_scores_df in (
        ("new", at(20), scores_df),
        ("late", at(1), scores_df.limit(0)),
    ):
        sightings_df = create_df(
            spark, schemas.SIGHTINGS, [make_sighting(link, seen_at, seen_at)]
        )
        upkeep.merge_score_matches(warehouse, sightings_df, new_scores_df, link)
    assert links_per_call == [["new"], ["late"]]
    assert warehouse.score_matches.read().filter("in_time").count() == 2
