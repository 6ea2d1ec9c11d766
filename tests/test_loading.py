"""Tests for ingestion into the raw layer and the downstream bronze and silver loads."""

from datetime import timedelta

import pytest

from presstone import schemas
from presstone.operators import incremental
from presstone.operators.extraction import ExtractionRules
from presstone.operators.versions import current_articles
from presstone.outlets import RSS_FEED
from presstone.plans import ingest, load
from presstone.queries import ingestion
from presstone.sources.inputs import LandedData
from tests import by_hand
from tests.helpers import (
    assert_records_equal,
    assert_rows_equal,
    at,
    create_df,
    read_records,
    count_scanned_rows,
    make_sighting,
)
from tests.made_up import generate_edge_case_tables, response, rss

PUB_DATE_FIELDS = {"pubDate": "2026-01-05"}


@pytest.fixture
def raw(spark):
    return lambda *records: create_df(spark, schemas.SIGHTINGS, records)


@pytest.fixture
def landing(spark):
    empty_dfs = [
        create_df(spark, schema, [])
        for schema in (schemas.LINK_LOOKUPS, schemas.FETCHED_PAGES)
    ]
    return lambda *responses: LandedData(
        create_df(spark, schemas.PAYLOADS, responses), *empty_dfs
    )


def test_overlapping_batches_append_each_response_once(warehouse, landing):
    first = response(1, "bbc", rss({"link": "a", **PUB_DATE_FIELDS}, {"link": "a"}))
    malformed = response(2, "npr", "<rss>")
    second = response(3, "bbc", first["payload"])
    assert ingest.ingest(warehouse, landing(first, malformed), at(5)).total_rows == 2
    second_run = ingest.ingest(
        warehouse, landing(first, malformed, second), at(6), sources=["bbc", "npr"]
    )
    assert second_run.rows_by_source == {"bbc": 2, "npr": 0}
    assert_rows_equal(
        warehouse.raw.read().select("payload_id", "position", "loaded_at"),
        [(1, 1, at(5)), (1, 2, at(5)), (3, 1, at(6)), (3, 2, at(6))],
    )
    assert_rows_equal(
        warehouse.payload_quarantine.read(),
        [
            (1, "bbc", "undated", [2], first["payload"]),
            (2, "npr", "malformed", [0], "<rss>"),
            (3, "bbc", "undated", [2], first["payload"]),
        ],
    )


def test_outlets_and_feed_recovery_are_configurable(warehouse, landing):
    # Synthetic data: a feed truncated inside its second item.
    truncated_feed = rss(
        {"link": "whole"}, {"link": "partial", **PUB_DATE_FIELDS}
    ).partition("</pubDate>")[0]
    rules = ExtractionRules({"gazette": RSS_FEED}, salvage_feeds=True)
    result = ingest.ingest(
        warehouse, landing(response(1, "gazette", truncated_feed)), at(5), rules
    )
    assert_rows_equal(result.articles.select("source", "link"), [("gazette", "whole")])
    assert warehouse.payload_quarantine.read().first().reason == "malformed"


def test_result_limit_is_configurable(spark, sample_dir):
    searches = by_hand.group_records(
        read_records(sample_dir, "landed_payloads"), "source", "batch_id"
    )
    pages = [
        by_hand.parse_search_pages(rows)[0]
        for key, rows in searches.items()
        if key[0] == "nytimes"
    ]
    expected = [
        a
        for search in pages
        for a in by_hand.extract_search_articles([sum(search, [])[:13]])
    ]
    assert_records_equal(
        ingestion.ingest_nytimes(spark, sample_dir, result_limit=13), expected
    )


def test_ingests_feed_archive_and_quarantines_invalid_files(warehouse, tmp_path):
    # Synthetic data: one file is truncated and one is not UTF-8.
    item = {"title": "old", "link": "a", "description": "&eacute;", **PUB_DATE_FIELDS}
    contents = {
        "bbc/1.xml": rss(item, item).encode(),
        "bbc/2.xml": rss({**item, "title": "new", "pubDate": "2026-01-06"}).encode(),
        "bbc/cut.xml": rss(item, item).encode()[:-20],
        "a b+c/1.xml": rss(item).encode(),
        "npr/latin.xml": rss({"title": "é"}).encode("latin-1"),
    }
    for name, content in contents.items():
        path = tmp_path / "archive" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    articles_df = ingest.ingest_feed_files(warehouse, str(tmp_path / "archive"))
    expected = [
        ("new", "a", "é", at(6), "bbc", 3),
        ("old", "a", "é", at(5), "a b+c", 1),
    ]
    assert_rows_equal(articles_df, expected)
    rejects = warehouse.file_quarantine.read().collect()
    assert sorted(row.path.rpartition("/")[2] for row in rejects) == [
        "cut.xml",
        "latin.xml",
    ]


def test_current_articles_deduplicates_by_version_precedence(raw):
    expected = [
        make_sighting("newest", at(3), headline="z"),
        make_sighting("undated", None),
        make_sighting("headline", at(1), headline="B", body="z"),
        make_sighting("body", at(1), body="z"),
        make_sighting("newest", at(1), source="BBC"),
    ]
    superseded = [
        make_sighting("newest", at(2), loaded_at=at(9)),
        make_sighting("undated", at(9)),
        make_sighting("headline", at(1), headline="a"),
        make_sighting("headline", at(1), headline=None),
        make_sighting("body", at(1), body=None),
    ]
    assert_records_equal(current_articles(raw(*superseded, *expected)), expected)


def test_loads_only_rows_after_high_water_mark(warehouse, raw):
    existing = [
        make_sighting("mark", at(5)),
        make_sighting("revised", at(4)),
        make_sighting(None, at(1)),
    ]
    load.load_incremental(warehouse.bronze, raw(*existing))
    loaded = [
        make_sighting("after", at(5, 0, 1)),
        make_sighting("revised", at(6), headline="new"),
        make_sighting(None, at(6)),
        make_sighting("no mark yet", None, source="npr"),
    ]
    dropped = [
        make_sighting("before", at(4)),
        make_sighting("at", at(5)),
        make_sighting("undated", None),
    ]
    for _ in range(2):
        load.load_incremental(warehouse.bronze, raw(*existing, *loaded, *dropped))
        assert_records_equal(warehouse.bronze.read(), [existing[0], *loaded])
    lookback_df = load.load_incremental(
        warehouse.bronze, raw(*dropped), timedelta(days=2)
    )
    assert_records_equal(lookback_df, [make_sighting("at", at(5))])


@pytest.mark.parametrize("further_outlets", [0, 100])
def test_daily_load_does_not_scan_old_raw_rows(
    warehouse, raw, settings, further_outlets
):
    inactive_rows = [
        make_sighting("g", at(1), source=f"outlet {n}") for n in range(further_outlets)
    ]
    old_rows = [
        make_sighting("a", at(1)),
        make_sighting("b", None),
        make_sighting("c", at(2), source="npr"),
        *inactive_rows,
    ]
    high_water_rows = [
        make_sighting("d", at(5, 12)),
        make_sighting("e", at(4), source="npr"),
    ]
    new_row = make_sighting("f", at(5, 13))
    for sightings in (old_rows * 50, [*high_water_rows, new_row]):
        ingest.append_articles(warehouse.raw, raw(*sightings).coalesce(1))

    settings({"spark.sql.adaptive.enabled": False})
    filtered_df = incremental.filter_after_high_water_mark(
        warehouse.raw.read(), raw(*high_water_rows, *inactive_rows)
    )
    assert count_scanned_rows(filtered_df, "body") == 3
    assert [row.link for row in filtered_df.collect()] == ["f"]


def test_daily_upsert_rewrites_only_files_with_recent_or_revised_rows(
    warehouse, raw, settings
):
    settings({"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False})
    january = {
        f"{d}/{h}": make_sighting(f"{d}/{h}", at(d, h))
        for d in range(1, 32)
        for h in range(24)
    }
    load.load_incremental(warehouse.bronze, raw(*january.values()))
    files_before = set(warehouse.bronze.read().inputFiles())
    links = ["3/7", *(f"{day}/{hour}" for day in (31, "new") for hour in range(24))]
    february = {link: make_sighting(link, at(31) + timedelta(days=1)) for link in links}
    load.load_incremental(warehouse.bronze, raw(*february.values()))
    assert (
        len(files_before) == 32
        and len(files_before - set(warehouse.bronze.read().inputFiles())) <= 3
    )
    assert_records_equal(warehouse.bronze.read(), (january | february).values())


@pytest.mark.parametrize("seed", range(4))
def test_multi_day_load_matches_sequential_daily_loads(raw, seed):
    sightings = generate_edge_case_tables(seed)["raw_articles"]
    bronze = {}
    for day in sorted({row["loaded_at"].date() for row in sightings}):
        daily_batch = [row for row in sightings if row["loaded_at"].date() == day]
        bronze |= by_hand.deduplicate_sightings(by_hand.candidates(bronze, daily_batch))
    assert_records_equal(
        incremental.get_daily_upsert_rows(raw(*sightings)), bronze.values()
    )


def test_undated_current_version_does_not_advance_high_water_mark(raw):
    sightings_df = raw(
        *(make_sighting("a", at(9), at(1)), make_sighting("a", None, at(1))),
        *(
            make_sighting("b", at(2), at(2)),
            make_sighting("c", at(8), at(2)),
            make_sighting("c", None, at(2)),
        ),
        *(make_sighting("d", at(7), at(3)), make_sighting("d", None, at(3))),
        make_sighting("e", at(4), at(4)),
    )
    high_water_marks = (
        incremental.compute_daily_high_water_marks(sightings_df)
        .orderBy("load_date")
        .collect()
    )
    assert [row.mark for row in high_water_marks] == [None, None, at(2), at(7)]


def test_silver_is_unaffected_by_later_bronze_loads(warehouse, raw):
    load.load_incremental(warehouse.bronze, raw(make_sighting("a", at(1))))
    load.build_silver(warehouse)
    load.load_incremental(warehouse.bronze, raw(make_sighting("a", at(2))))
    assert_records_equal(warehouse.silver.read(), [make_sighting("a", at(1))])
