"""Tests that skewed keys produce exact results and are never processed by a single task."""

import random
import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from presstone.operators import ordered
from presstone.operators.incremental import (
    filter_after_high_water_mark,
    with_published_day,
)
from presstone.operators.joins import null_safe_join, salted_join
from presstone.operators.keyed import first_per_key, integer_desc, nulls_last
from presstone.operators.paging import first_n_results
from presstone.operators.reports import daily_tone, extreme_articles
from presstone.operators.responses import parse_responses
from presstone.operators.versions import article_dates
from presstone.queries import ingestion, loads, loads_sql, scores, scores_sql
from presstone.queries.scenario import read_history
from presstone.sources.inputs import InputTables
from presstone.sources.literals import create_literal_df
from presstone.sources.scratch import stage
from tests.helpers import assert_matches_sql, assert_rows_equal, get_final_plan


@pytest.fixture
def many_slices(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about half the rows share a key and a quarter have a null key."""
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 50}"]), n, n % 7) for n in range(2000)
    ]
    rng.shuffle(rows)
    return create_literal_df(spark, rows, "key STRING, step INT, amount INT")


def test_first_per_key_respects_sort_order(spark):
    rows = [
        ("k", None, 9),
        ("k", "b", 9),
        ("k", "a", -(2**63)),
        ("k", "a", 5),
        (None, None, 1),
    ]
    df = create_literal_df(spark, rows, "key STRING, text STRING, id BIGINT")
    order_by = [*nulls_last("text"), integer_desc("id")]
    result_df = first_per_key(df, ["key"], order_by, n=count("*"))
    assert_rows_equal(result_df, [("k", "a", 5, 4), (None, None, 1, 1)])


def test_first_per_key_partially_aggregates_before_shuffle(skewed):
    plan = get_final_plan(first_per_key(skewed, ["key"], ["step"]))
    assert "partial_min" in plan and "Window" not in plan


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_literal_df(spark, [(None, 1), ("", 2)], "key STRING, a INT")
    right_df = create_literal_df(spark, [(None, 3), ("x", 4)], "key STRING, b INT")
    joined_df = null_safe_join(left_df, right_df, ["key"], "full")
    assert_rows_equal(joined_df, [(None, 1, 3), ("", 2, None), ("x", None, 4)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_duplicates_without_changing_results(
    spark, settings, many_slices, how
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    bucket = col("id") % 3
    key = (
        when(bucket == 0, "hot")
        .when(bucket == 1, col("id").cast("string"))
        .alias("key")
    )
    df = spark.range(0, 6000, numPartitions=16).select(key)
    lookup_df = df.filter(~col("key").endswith("1")).groupBy("key").count()

    def max_key_count_per_partition(joined_df):
        with_partition_id_df = joined_df.withColumn("task", spark_partition_id())
        return max(Counter(with_partition_id_df.collect()).values())

    salted_df = salted_join(df, lookup_df, "key", how)
    unsalted_df = df.join(lookup_df, "key", how)
    assert_rows_equal(salted_df, unsalted_df.collect())
    assert max_key_count_per_partition(unsalted_df) == 2000
    assert max_key_count_per_partition(salted_df) < 1000


def test_range_partition_splits_hot_key_evenly(skewed, many_slices):
    sizes_df = (
        ordered._range_partition(skewed, ["key"], ["step"]).groupBy("_slice").count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 2000 / 8


def test_running_totals_match_window_functions(skewed, many_slices):
    window = Window.partitionBy("key")
    total = F.sum("amount")
    expected_df = skewed.select(
        "*", total.over(window.orderBy("step")), total.over(window)
    )
    result_df = ordered.with_running_total(skewed, ["key"], ["step"], col("amount"))
    assert_rows_equal(result_df, expected_df.collect())


def test_adjacent_rows_match_window_functions(skewed, many_slices):
    df = skewed.withColumn("text", concat(lit("x" * 300), col("step")))
    window = Window.partitionBy("key").orderBy("amount", "text")
    row = struct("step")
    window_cols = (
        row_number().over(window),
        lag(row).over(window),
        lead(row).over(window),
    )
    result_df = ordered.with_adjacent_rows(
        df, ["key"], ["amount"], ["step"], tie_break=["text"]
    )
    assert_rows_equal(result_df, df.select(*skewed.columns, *window_cols).collect())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            loads.article_revisions, loads_sql.ARTICLE_REVISIONS, id="revisions"
        ),
        pytest.param(
            loads.future_dated_articles, loads_sql.FUTURE_DATED_ARTICLES, id="blocked"
        ),
        pytest.param(
            scores.scoring_coverage_daily,
            scores_sql.SCORING_COVERAGE_DAILY,
            id="median",
        ),
    ],
)
def test_results_match_sql_when_groups_span_partitions(
    spark, awkward_dir, many_slices, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_rank_limits_apply_before_shuffle(spark, sample_dir):
    responses_df = stage(
        parse_responses(InputTables(spark, sample_dir).read("landed_payloads"))
    )
    history = read_history(spark, sample_dir)
    for ranked_df in (extreme_articles(*history), first_n_results(responses_df)):
        assert re.search(r"WindowGroupLimit .* Partial", get_final_plan(ranked_df))


def test_daily_report_prunes_text_columns(spark, sample_dir):
    sightings_df, scores_df = read_history(spark, sample_dir)
    assert not re.search(
        "headline|body",
        get_final_plan(daily_tone(article_dates(sightings_df), scores_df)),
    )


def test_high_water_mark_filter_is_pushed_down(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": 10_000})
    sightings_df = stage(with_published_day(read_history(spark, sample_dir)[0]))
    plan = get_final_plan(
        filter_after_high_water_mark(sightings_df, sightings_df, timedelta(hours=1))
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(published_day", plan)
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "query", [scores.unscored_articles, scores.build_prompt, ingestion.fetch_pages]
)
def test_semi_join_filters_text_before_aggregation(spark, sample_dir, settings, query):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_final_plan(query(spark, sample_dir))
    assert "LeftSemi" in plan.partition("partial_min(")[2]


def test_each_response_is_parsed_once(spark, sample_dir):
    plan = get_final_plan(ingestion.normalize_timestamp(spark, sample_dir))
    assert plan.count("from_xml(") == 1 and "Python" not in plan


def test_each_page_is_stripped_once_without_python_udfs(spark, sample_dir):
    plan = get_final_plan(ingestion.extract_main_text(spark, sample_dir))
    assert (
        plan.count("nav|footer") == 1
        and "Python" not in plan
        and "from_json" not in plan
    )
