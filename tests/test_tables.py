"""Tests for table storage: atomic and idempotent writes, and immutable data files."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from presstone import schemas
from presstone.sources import scratch
from presstone.sources.tables import ConcurrentWriteError, Table
from presstone.sources.warehouse import Warehouse
from tests.helpers import assert_records_equal, create_df, score, make_sighting
from tests.made_up import write_records


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a [100%] odd name"), schemas.SCORES)


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, schemas.SCORES, records).coalesce(1)


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().schema == schemas.SCORES and table.read().isEmpty()


def test_append_is_idempotent_only_with_same_load_id(table, rows):
    table.append(rows(score("a", 0.1)))
    table.append(rows(score("a", 0.1)))
    table.append(rows(score("b", 0.2)), load_id="monday")
    replayed_df = table.append(rows(score("c", 0.3)), load_id="monday")
    assert_records_equal(replayed_df, [score("b", 0.2)])
    assert_records_equal(
        table.read(), [score("a", 0.1), score("a", 0.1), score("b", 0.2)]
    )


def test_replacing_table_from_itself_preserves_reader_snapshot(table, rows):
    table.append(rows(score("a", 0.25)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("sentiment_score", col("sentiment_score") * 2))
    assert_records_equal(table.read(), [score("a", 0.5)])
    assert_records_equal(snapshot_df, [score("a", 0.25)])


def test_upsert_updates_inserts_deletes_and_preserves_rows(table, rows):
    table.append(
        rows(
            score("keep", 0.1), score("swap", 0.1), score(None, 0.1), score("drop", 0.1)
        )
    )
    batch = [score("swap", None), score(None, 0.2), score("new", 0.2), score("", 0.2)]
    for _ in range(2):
        table.upsert(rows(*batch), ["link"], covering=rows(score("drop", None)))
        assert_records_equal(table.read(), [score("keep", 0.1), *batch])


def test_upsert_rewrites_only_files_with_matching_keys(table, rows):
    unaffected_files = set(table.append(rows(score("old", 0.1))).inputFiles())
    affected_files = set(
        table.append(rows(score("a", 0.1), score("b", 0.1))).inputFiles()
    )
    table.upsert(rows(score("a", 0.9)), ["link"])
    current_files = set(table.read().inputFiles())
    assert unaffected_files <= current_files and not affected_files & current_files
    assert_records_equal(
        table.read(), [score("old", 0.1), score("a", 0.9), score("b", 0.1)]
    )


def test_lookup_reads_only_files_with_matching_keys(table, rows):
    keys_df = rows(score(None, None), score("absent", None)).select("link")
    assert table.lookup(keys_df).isEmpty()
    table.append(rows(score("old", 0.1)))
    matching_batch_df = table.append(rows(score(None, 0.2), score("b", 0.1)))
    assert_records_equal(table.lookup(keys_df), [score(None, 0.2)])
    assert table.lookup(keys_df).inputFiles() == matching_batch_df.inputFiles()


def test_upsert_preserves_unaffected_files_in_same_directory(table, rows):
    records = [score(link, 0.1) for link in "abcd"]
    table.append(rows(*records).repartitionByRange(4, "link"))
    original_files = set(table.read().inputFiles())
    for link in "ab":
        table.upsert(rows(score(link, 0.9)), ["link"])
    assert len(original_files & set(table.read().inputFiles())) == 2
    assert_records_equal(table.read(), [score("a", 0.9), score("b", 0.9), *records[2:]])


def test_compaction_merges_small_files_and_preserves_all_rows(table, rows):
    records = [score(link, 0.1) for link in "aab"]
    for record in records:
        table.append(rows(record))
    table.compact("scored_at")
    assert len(table.read().inputFiles()) == 1
    assert_records_equal(table.read(), records)


def test_failed_write_leaves_table_unchanged(table, rows):
    table.append(rows(score("a", 0.1)))
    failing_df = rows(score("b", 0.2)).withColumn(
        "link", raise_error("stop").cast("string")
    )
    for write in (
        table.append,
        table.replace,
        lambda df, load_id: table.upsert(df, ["link"]),
    ):
        with pytest.raises(PySparkException):
            write(failing_df, load_id="load")
        assert_records_equal(table.read(), [score("a", 0.1)])
    table.append(rows(score("b", 0.2)), load_id="load")
    assert table.read().count() == 2


def test_detects_concurrent_write(spark, table, rows, monkeypatch):
    original_write = table._write

    def write_with_concurrent_commit(df):
        Table(spark, table.root, table.schema).append(rows(score("other", 0.1)))
        return original_write(df)

    monkeypatch.setattr(table, "_write", write_with_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        table.append(rows(score("mine", 0.2)))
    assert_records_equal(table.read(), [score("other", 0.1)])


def test_upsert_does_not_modify_external_files(table, rows, tmp_path):
    external_path = tmp_path / "outside.parquet"
    write_records(external_path, schemas.SCORES, [score("a", 0.1), score("b", 0.1)])
    original_bytes = external_path.read_bytes()
    table.point_at(str(external_path))
    table.upsert(rows(score("a", 0.9)), ["link"])
    assert_records_equal(table.read(), [score("a", 0.9), score("b", 0.1)])
    assert external_path.read_bytes() == original_bytes


def test_read_raises_on_missing_data_files(table, tmp_path):
    table.point_at(str(tmp_path / "lost.parquet"))
    with pytest.raises(PySparkException):
        table.read()


def test_read_raises_on_plain_parquet_directory(spark, tmp_path):
    write_records(tmp_path / "part-0.parquet", schemas.SCORES, [score("a", 0.1)])
    with pytest.raises(ValueError, match="point_at"):
        Table(spark, str(tmp_path), schemas.SCORES).read()


def test_directory_is_superseded_once_no_table_references_it(spark, warehouse):
    articles_df = create_df(spark, schemas.ARTICLES, [make_sighting("a", None)])
    warehouse.bronze.replace(articles_df)
    (original_path,) = warehouse.bronze.paths()
    warehouse.silver.point_at(original_path)
    warehouse.bronze.replace(articles_df)
    assert warehouse.superseded_folders() == []
    warehouse.silver.share_rows_of(warehouse.bronze)
    assert [Path(folder).name for folder in warehouse.superseded_folders()] == [
        Path(original_path).name
    ]


def test_table_locations_can_be_overridden(spark, tmp_path):
    assert (
        Warehouse(spark, str(tmp_path), {"raw": "/landing/raw"}).raw.root
        == "/landing/raw"
    )
    with pytest.raises(ValueError, match="rawe"):
        Warehouse(spark, str(tmp_path), {"rawe": "/landing/raw"})


def test_staging_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark, rows):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch.staged(rows(score("a", 0.1))) as staged_df:
        path = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            checkpoint_dir.removeprefix("file:")
        )
    assert not path.parent.exists() and path.parent.parent.exists()
