"""Tests for trends and score audits, using datasets small enough to verify by hand."""

from datetime import date

from presstone import schemas
from presstone.operators import score_audits, trends
from presstone.operators.reports import daily_tone
from presstone.operators.versions import article_dates
from tests.helpers import assert_rows_equal, at, create_df, score, make_sighting


def day(day_of_month):
    return date(2026, 1, day_of_month)


def tone(spark, *records):
    """Build a daily tone DataFrame from (outlet, day, score) tuples."""
    articles = [
        make_sighting(str(n), at(day_of_month), source=s)
        for n, (s, day_of_month, _) in enumerate(records)
    ]
    scores = [score(str(n), value) for n, (*_, value) in enumerate(records)]
    article_dates_df = article_dates(create_df(spark, schemas.SIGHTINGS, articles))
    return daily_tone(article_dates_df, create_df(spark, schemas.SCORES, scores))


def test_rolling_week_is_article_weighted_and_spans_seven_calendar_days(spark):
    daily_df = tone(spark, ("a", 1, 1.0), ("a", 1, 0.5), ("a", 7, 0.0), ("a", 8, -1.0))
    assert_rows_equal(
        trends.sentiment_rolling_week(daily_df).drop("source"),
        [(day(1), 2, 0.75, None), (day(7), 3, 0.5, None), (day(8), 2, -0.5, 0.75)],
    )


def test_tone_shift_is_z_score_against_preceding_days(spark):
    daily_df = tone(spark, ("a", 1, -0.1), ("a", 2, 0.0), ("a", 3, 0.1), ("a", 4, 0.4))
    assert_rows_equal(
        trends.tone_shift_days(daily_df, min_days=3),
        [("a", day(4), 0.4, 1, 3, 0.0, 4.0)],
    )


def test_tone_gap_uses_pooled_mean_of_other_outlets(spark):
    daily_df = tone(
        spark, ("a", 1, 0.9), ("b", 1, 0.0), ("b", 1, 0.0), ("c", 1, 0.3), ("a", 2, 1.0)
    )
    assert_rows_equal(
        trends.outlet_tone_gap(daily_df).select("source", "other_articles", "tone_gap"),
        [("a", 3, 0.8), ("b", 2, -0.6), ("c", 3, 0.0), ("a", 0, None)],
    )


def test_outlets_with_opposite_tone_are_negatively_correlated(spark):
    daily_df = tone(
        spark,
        *(row for n in (1, 2, 3) for row in [("a", n, n / 10), ("b", n, -n / 10)])
    )
    assert_rows_equal(
        trends.outlet_tone_correlation(daily_df), [("a", "b", 3, 0.4, -1.0)]
    )


def test_adjusted_tone_is_unbiased_when_outlet_misses_negative_day(spark):
    daily_df = tone(spark, ("a", 1, 0.5), ("a", 2, -0.5), ("b", 1, 0.5))
    assert_rows_equal(
        trends.outlet_tone_adjusted(daily_df), [("a", 2, 0.0, 0.0), ("b", 1, 0.5, 0.0)]
    )


def test_more_articles_on_same_days_do_not_narrow_confidence_interval(spark):
    daily_df = tone(
        spark, ("a", 1, 0.2), ("a", 2, 0.4), *[("b", 1, 0.2), ("b", 2, 0.4)] * 5
    )
    intervals_df = trends.outlet_tone_intervals(daily_df)
    assert_rows_equal(
        intervals_df.select("articles", "standard_error"), [(2, 0.1), (10, 0.1)]
    )


def test_scoring_coverage_and_median_time_to_first_score(spark):
    articles_df = create_df(
        spark, schemas.SIGHTINGS, [make_sighting(link, at(1)) for link in "abcd"]
    )
    scores = [
        score("a", 0.0, at(1, 2)),
        score("a", 0.0, at(9)),
        score("b", 0.0, at(1, 5)),
    ]
    coverage_df = score_audits.scoring_coverage_daily(
        articles_df, create_df(spark, schemas.SCORES, [*scores, score("c", None)])
    )
    assert_rows_equal(coverage_df, [("bbc", day(1), 4, 2, 0.5, 3.5)])
