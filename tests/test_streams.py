"""Tests that streaming jobs produce correct tables regardless of batch boundaries or restarts."""

import os
import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from presstone import schemas
from presstone.operators.extraction import conform_articles
from presstone.queries import loads_sql, streams_sql
from presstone.queries.scenario import HISTORY_CLOCK
from presstone.scorers import WordListScorer
from presstone.sources.inputs import INPUT_SCHEMAS, InputTables, read_stream
from presstone.sources.tables import Table
from presstone.streaming import articles, monitors, tone
from tests import by_hand
from tests.helpers import (
    assert_matches_sql,
    assert_records_equal,
    at,
    read_landed_tables,
    read_records,
    make_sighting,
    list_staged_dirs,
)
from tests.made_up import write_records

NUM_PARTS = 3


class StreamFeeder:
    """Feed a table to a file stream in parts, range-partitioned by key if given, else split randomly."""

    def __init__(self, spark, data_dir, landing_dir, table, key=None):
        self.folder = landing_dir / table
        self.schema = INPUT_SCHEMAS[table]
        self.folder.mkdir()
        records = read_records(data_dir, table)
        if key is None:
            random.Random(0).shuffle(records)
            self.parts = [records[n::NUM_PARTS] for n in range(NUM_PARTS)]
        else:
            key_values = sorted({key(record) for record in records})
            part_by_key = {
                value: n * NUM_PARTS // len(key_values)
                for n, value in enumerate(key_values)
            }
            self.parts = [
                [r for r in records if part_by_key[key(r)] == n]
                for n in range(NUM_PARTS)
            ]
        self.stream = read_stream(
            spark, str(self.folder), self.schema, files_per_batch=1
        )

    def land(self, part_index):
        hidden_path = self.folder / f".{part_index}.parquet"
        write_records(hidden_path, self.schema, self.parts[part_index])
        os.utime(hidden_path, (part_index + 1e9, part_index + 1e9))
        hidden_path.rename(self.folder / f"{part_index}.parquet")


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return lambda table, key=None: StreamFeeder(
        spark, awkward_dir, tmp_path, table, key
    )


@pytest.fixture
def run_with_stops(monkeypatch):
    """Run one batch, then feed the rest, failing and restarting after each table's next commit."""

    def run(start_query, *feeders):
        for feeder in feeders:
            feeder.land(0)
        start_query().awaitTermination()
        for feeder in feeders:
            for part_index in range(1, NUM_PARTS):
                feeder.land(part_index)

        original_publish = Table._publish
        interrupted_roots = set()

        def publish_and_fail_once(table, *args):
            original_publish(table, *args)
            if table.root not in interrupted_roots:
                interrupted_roots.add(table.root)
                raise InterruptedError("planned stop")

        monkeypatch.setattr(Table, "_publish", publish_and_fail_once)
        while True:
            try:
                start_query().awaitTermination()
                break
            except (StreamingQueryException, InterruptedError) as error:
                assert "planned stop" in str(error)
        assert interrupted_roots

    return run


def load_time(record):
    return record["loaded_at"]


def test_ingest_payloads(spark, warehouse, awkward_dir, feed, run_with_stops):
    payloads = feed("landed_payloads", lambda record: -record["batch_id"])
    landing = InputTables(spark, awkward_dir).landing
    run_with_stops(
        lambda: articles.ingest_payloads_stream(warehouse, payloads.stream, landing),
        payloads,
    )
    landed_tables = read_landed_tables(awkward_dir)
    assert_records_equal(
        conform_articles(warehouse.raw.read()), by_hand.extract_all(*landed_tables)
    )

    def is_rejected(error, entries):
        return error or any(entry["published_at"] is None for entry in entries)

    rejected = [r for r in landed_tables[0] if is_rejected(*by_hand.parse_response(r))]
    assert_records_equal(
        warehouse.payload_quarantine.read().select("payload_id", "payload"), rejected
    )


def test_load_incremental(warehouse, awkward_dir, feed, run_with_stops):
    raw = feed("raw_articles", lambda record: load_time(record).date())
    run_with_stops(lambda: articles.load_incremental_stream(warehouse, raw.stream), raw)
    assert_matches_sql(
        warehouse.bronze.read(), awkward_dir, streams_sql.LOAD_INCREMENTAL_STREAM
    )


def test_latest_articles(warehouse, awkward_dir, feed, run_with_stops):
    raw = feed("raw_articles")
    run_with_stops(lambda: articles.latest_articles_stream(warehouse, raw.stream), raw)
    tracked_df = warehouse.tracked_articles.read()
    assert_matches_sql(tracked_df, awkward_dir, streams_sql.LATEST_ARTICLES_STREAM)
    assert_matches_sql(warehouse.silver.read(), awkward_dir, loads_sql.BUILD_SILVER)


def test_score_articles(spark, warehouse, awkward_dir, feed, run_with_stops):
    inputs = InputTables(spark, awkward_dir)
    raw = feed("raw_articles", load_time)
    warehouse.scores.point_at(inputs.path("article_scores"))
    scorer = WordListScorer(inputs.read("tone_words"))
    run_with_stops(
        lambda: tone.score_articles_stream(warehouse, raw.stream, scorer), raw
    )
    new_scores_df = warehouse.scores.read().exceptAll(inputs.read("article_scores"))
    new_scores_df = new_scores_df.withColumnRenamed("scored_at", "first_seen")
    assert_matches_sql(new_scores_df, awkward_dir, streams_sql.SCORE_ARTICLES_STREAM)


def test_failed_link_is_not_retried_when_seen_again(warehouse, feed, run_with_stops):
    raw = feed("raw_articles", load_time)
    run_with_stops(
        lambda: tone.score_articles_stream(warehouse, raw.stream, lambda prompt: "?"),
        raw,
    )
    links = {record["link"] for part in raw.parts for record in part} - {None}
    assert warehouse.score_attempts.read().count() == len(links)


def test_sentiment_daily(warehouse, awkward_dir, feed, run_with_stops):
    raw = feed("raw_articles")
    scores = feed("article_scores")
    run_with_stops(
        lambda: tone.sentiment_daily_stream(warehouse, raw.stream, scores.stream),
        raw,
        scores,
    )
    assert_matches_sql(
        warehouse.gold_daily.read(), awkward_dir, streams_sql.SENTIMENT_DAILY_STREAM
    )


def test_score_timeliness(warehouse, awkward_dir, feed, run_with_stops):
    raw = feed("raw_articles")
    scores = feed("article_scores")
    run_with_stops(
        lambda: monitors.score_timeliness_stream(warehouse, raw.stream, scores.stream),
        raw,
        scores,
    )
    matches_df = warehouse.score_matches.read()
    assert_matches_sql(matches_df, awkward_dir, streams_sql.SCORES_IN_TIME_STREAM)


def test_feed_outages(warehouse, awkward_dir, feed, run_with_stops):
    raw = feed("raw_articles")
    run_with_stops(
        lambda: monitors.feed_outages_stream(
            warehouse, raw.stream, lambda: HISTORY_CLOCK
        ),
        raw,
    )
    assert_matches_sql(
        warehouse.outages.read(), awkward_dir, streams_sql.FEED_OUTAGES_STREAM
    )


def create_daily_sightings_stream(spark, input_dir, num_days):
    input_dir.mkdir()
    for day in range(1, num_days + 1):
        path = input_dir / f"{day}.parquet"
        write_records(
            path, schemas.SIGHTINGS, [make_sighting(str(day), at(day), at(day))]
        )
        os.utime(path, (day + 1e9, day + 1e9))
    return read_stream(spark, str(input_dir), schemas.SIGHTINGS, files_per_batch=1)


def test_restart_without_new_files_reports_outage(spark, warehouse, tmp_path):
    stream = create_daily_sightings_stream(spark, tmp_path / "raw", 1)
    monitors.feed_outages_stream(warehouse, stream, lambda: at(1, 1)).awaitTermination()
    assert warehouse.outages.read().isEmpty()
    monitors.feed_outages_stream(warehouse, stream, lambda: at(7)).awaitTermination()
    assert [row.silent_hours for row in warehouse.outages.read().collect()] == [144]


def test_idle_stream_reports_outage(spark, warehouse, tmp_path, settings):
    settings({"spark.sql.streaming.noDataProgressEventInterval": "2s"})
    stream = create_daily_sightings_stream(spark, tmp_path / "raw", 1)
    now = [at(1, 1)]
    query = monitors.feed_outages_stream(
        warehouse, stream, lambda: now[0], interval="1 second"
    )
    try:
        query.processAllAvailable()
        now[0], deadline = at(7), time.monotonic() + 60
        while warehouse.outages.read().isEmpty():
            assert time.monotonic() < deadline
    finally:
        query.stop()


def test_micro_batches_clean_up_staging_dirs(spark, warehouse, tmp_path):
    dirs_before = list_staged_dirs(spark)
    stream = create_daily_sightings_stream(spark, tmp_path / "raw", 10)
    articles.load_incremental_stream(warehouse, stream).awaitTermination()
    assert warehouse.bronze.version() == warehouse.bronze.read().count() == 10
    assert list_staged_dirs(spark) == dirs_before


def test_quality_monitor(warehouse, awkward_dir, feed, run_with_stops):
    raw = feed("raw_articles")
    run_with_stops(lambda: monitors.quality_monitor_stream(warehouse, raw.stream), raw)
    counts_df = warehouse.load_quality.read()
    assert_matches_sql(counts_df, awkward_dir, streams_sql.QUALITY_MONITOR_STREAM)


def test_stream_with_trigger_interval_keeps_running(warehouse, awkward_dir, feed):
    raw = feed("raw_articles")
    query = monitors.quality_monitor_stream(
        warehouse, raw.stream, interval="100 milliseconds"
    )
    try:
        for part_index in range(NUM_PARTS):
            raw.land(part_index)
            query.processAllAvailable()
        # The previous call may have used a file listing that started before the last file arrived.
        query.processAllAvailable()
    finally:
        query.stop()
    counts_df = warehouse.load_quality.read()
    assert_matches_sql(counts_df, awkward_dir, streams_sql.QUALITY_MONITOR_STREAM)
