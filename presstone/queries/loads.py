"""Queries on loading raw articles into bronze and silver."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from presstone import schemas
from presstone.operators import incremental, lateness, versions
from presstone.operators.joins import null_safe_join
from presstone.operators.versions import ARTICLE_KEY, current_articles
from presstone.plans import ingest, load
from presstone.queries.scenario import CUTOFF, split_at, read_sightings
from presstone.sources.tables import Table
from presstone.sources.warehouse import Warehouse


def append_articles(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Write the raw table in two loads and compare loaded and stored row counts per outlet."""
    raw = Warehouse.temporary(spark).raw
    earlier, later = split_at(read_sightings(spark, data_dir), "loaded_at", cutoff)
    counts = {
        "rows_first": ingest.append_articles(raw, earlier),
        "rows_appended": ingest.append_articles(raw, later),
        "rows_stored": ingest.rows_per_source(raw.read()),
    }
    metrics = versions.union_sources(
        df.withColumn("figure", lit(name)) for name, df in counts.items()
    )
    return metrics.groupBy("source").pivot("figure", [*counts]).sum("rows").fillna(0)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the current version of each link per outlet."""
    warehouse = Warehouse.temporary(spark)
    load.load_full_refresh(warehouse.bronze, read_sightings(spark, data_dir))
    return load.build_silver(warehouse)


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's high-water mark after a full refresh."""
    return incremental.compute_high_water_marks(
        versions.article_dates(read_sightings(spark, data_dir))
    )


def latest_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest article for each link, deduplicated across outlets."""
    sightings = read_sightings(spark, data_dir)
    return versions.latest_per_link(sightings.select(*schemas.ARTICLES.names))


def after_high_water_mark(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the sightings past the high-water marks set by an initial load at the cutoff."""
    sightings = read_sightings(spark, data_dir)
    earlier, _ = split_at(sightings, "loaded_at", cutoff)
    return incremental.filter_after_high_water_mark(
        sightings, versions.article_dates(earlier)
    )


def load_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build bronze as of the cutoff and return it after one incremental load from all of raw."""
    sightings = read_sightings(spark, data_dir)
    bronze = _build_bronze_as_of(sightings, cutoff)
    load.load_incremental(bronze, sightings)
    return bronze.read()


def load_with_lookback(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    allowance: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Load incrementally with a lookback window, flagging the extra articles as ``recovered``."""
    sightings = read_sightings(spark, data_dir)
    bronze = _build_bronze_as_of(sightings, cutoff)
    existing = bronze.read()
    load.load_incremental(bronze, sightings, allowance)

    on_time = incremental.filter_after_high_water_mark(sightings, existing)
    baseline_keys = (
        existing.select(*ARTICLE_KEY).union(on_time.select(*ARTICLE_KEY)).distinct()
    )
    flagged = _enrich_bronze(baseline_keys.withColumn("recovered", lit(False)), bronze)
    return flagged.fillna(True, ["recovered"])


def upsert_by_key(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert all post-cutoff articles into bronze and return it with each key's ``action``."""
    sightings = read_sightings(spark, data_dir)
    bronze = _build_bronze_as_of(sightings, cutoff)
    existing = bronze.read()
    _, later = split_at(sightings, "loaded_at", cutoff)
    batch = bronze.upsert(current_articles(later), ARTICLE_KEY)
    return _enrich_bronze(
        incremental.classify_merge_actions(existing, batch, ARTICLE_KEY), bronze
    )


def replay_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows dropped, inserted and replaced by each daily incremental load, per outlet."""
    return incremental.replay_daily_loads(read_sightings(spark, data_dir))


def late_articles_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles that daily loads missed or whose version differs from a full refresh."""
    return lateness.late_articles_missed(read_sightings(spark, data_dir))


def allowance_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles missed by daily loads that each lookback window would have recovered."""
    return lateness.allowance_recovery(read_sightings(spark, data_dir))


def future_dated_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return future-dated articles and the number of later links each blocks from loading."""
    return lateness.future_dated_articles(read_sightings(spark, data_dir))


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every revised article."""
    return versions.article_revisions(read_sightings(spark, data_dir))


def _build_bronze_as_of(sightings: DataFrame, cutoff: datetime) -> Table:
    bronze = Warehouse.temporary(sightings.sparkSession).bronze
    earlier, _ = split_at(sightings, "loaded_at", cutoff)
    load.load_incremental(bronze, earlier)
    return bronze


def _enrich_bronze(metadata: DataFrame, bronze: Table) -> DataFrame:
    """Left join bronze to ``metadata`` on the article key, appending the metadata columns."""
    enriched = null_safe_join(bronze.read(), metadata, ARTICLE_KEY, "left")
    return enriched.select(
        *schemas.ARTICLES.names, *metadata.drop(*ARTICLE_KEY).columns
    )
