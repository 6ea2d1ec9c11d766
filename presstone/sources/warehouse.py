"""Catalog of the warehouse tables shared by the jobs."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from presstone import schemas
from presstone.sources.scratch import create_scratch_dir
from presstone.sources.tables import Table

_ARTICLE_SORT_COLUMNS = ("published_at", "link")


class Warehouse:
    """All warehouse tables, each stored at ``<root>/<table name>``.

    ``locations`` overrides individual table paths, for example ``{"raw": "hdfs:///landing/raw"}``.
    """

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables: dict[str, Table] = {}
        locations = locations or {}

        def register(name: str, schema: StructType, *cluster_by: str) -> Table:
            table_dir = locations.get(name, f"{self.root}/{name}")
            self.tables[name] = Table(spark, table_dir, schema, cluster_by)
            return self.tables[name]

        # Pipeline layers, from downloads and raw sightings to gold reports.
        self.downloads = register("downloads", schemas.DOWNLOADS)
        self.raw = register("raw", schemas.RAW)
        self.bronze = register("bronze", schemas.ARTICLES, *_ARTICLE_SORT_COLUMNS)
        self.silver = register("silver", schemas.ARTICLES)
        self.score_attempts = register("score_attempts", schemas.SCORE_ATTEMPTS)
        self.scores = register("scores", schemas.SCORES)
        self.gold_articles = register("gold_articles", schemas.GOLD_ARTICLES)
        self.gold_daily = register("gold_daily", schemas.GOLD_DAILY)
        self.gold_total = register("gold_total", schemas.GOLD_TOTAL)

        # Quarantined records.
        self.payload_quarantine = register(
            "payload_quarantine", schemas.PAYLOAD_QUARANTINE
        )
        self.file_quarantine = register("file_quarantine", schemas.FILE_QUARANTINE)
        self.article_quarantine = register(
            "article_quarantine", schemas.ARTICLE_QUARANTINE
        )
        self.score_quarantine = register("score_quarantine", schemas.SCORE_QUARANTINE)

        # Monitoring.
        self.freshness_results = register(
            "freshness_results", schemas.FRESHNESS_RESULTS
        )
        self.check_results = register("check_results", schemas.CHECK_RESULTS)
        self.load_quality = register("load_quality", schemas.LOAD_QUALITY)
        self.outages = register("outages", schemas.OUTAGES)
        self.score_matches = register(
            "score_matches", schemas.SCORE_MATCHES, "first_seen", "link"
        )

        # State that incremental jobs persist between batches.
        self.tracked_articles = register(
            "tracked_articles", schemas.TRACKED_ARTICLES, *_ARTICLE_SORT_COLUMNS
        )
        self.report_articles = register("report_articles", schemas.ARTICLE_TONE)
        self.report_scores = register("report_scores", schemas.LINK_TONE)
        self.load_spells = register("load_spells", schemas.LOAD_PERIODS)
        self.watched_scores = register("watched_scores", schemas.WATCHED_SCORES)

        # Backfills, estimates and learned word lists.
        self.archived_articles = register(
            "archived_articles", schemas.ARCHIVED_ARTICLES
        )
        self.link_sketches = register("link_sketches", schemas.LINK_SKETCHES)
        self.sampled_links = register("sampled_links", schemas.SAMPLED_LINKS)
        self.learned_words = register("learned_words", schemas.LEARNED_WORDS)

        if unknown_tables := sorted(locations.keys() - self.tables.keys()):
            raise ValueError(f"No such tables: {', '.join(unknown_tables)}")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared storage that is deleted on application exit."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def superseded_folders(self) -> list[str]:
        """List the data directories that no table references, for a retention job to expire.

        Call this only when no job is running: in-progress writes are not referenced yet either.
        """
        tables = self.tables.values()
        in_use = {
            part
            for table in tables
            for path in table.paths()
            for part in path.split("/")
        }
        data_dirs = (
            data_dir for table in tables for data_dir in table.written_folders()
        )
        return [
            data_dir
            for data_dir in data_dirs
            if posixpath.basename(data_dir) not in in_use
        ]
