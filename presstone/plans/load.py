"""Load raw article records into bronze (one row per article), and build silver from bronze."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame

from presstone import schemas
from presstone.operators.incremental import (
    filter_after_high_water_mark,
    get_daily_upsert_rows,
)
from presstone.operators.screening import (
    filter_invalid_articles,
    find_duplicate_link_articles,
    filter_valid_articles,
)
from presstone.operators.versions import ARTICLE_KEY, current_articles, latest_per_link
from presstone.outlets import OUTLETS
from presstone.sources.tables import Table
from presstone.sources.warehouse import Warehouse


def load_full_refresh(bronze: Table, raw_articles: DataFrame) -> DataFrame:
    """Overwrite bronze with the current version of every article, including late arrivals."""
    return bronze.replace(current_articles(raw_articles))


def load_incremental(
    bronze: Table,
    raw_articles: DataFrame,
    allowed_lateness: timedelta = timedelta(0),
    load_id: str | None = None,
) -> DataFrame:
    """Upsert and return articles newer than their source's high-water mark in bronze.

    If the table does not exist, all articles are loaded. Late arrivals behind the high-water mark
    are skipped until the next full refresh, unless they fall within ``allowed_lateness``.
    """
    if bronze.exists():
        raw_articles = filter_after_high_water_mark(
            raw_articles, bronze.read(), allowed_lateness
        )
    return bronze.upsert(current_articles(raw_articles), ARTICLE_KEY, load_id)


def load_valid_articles(
    bronze: Table,
    raw_articles: DataFrame,
    sources: Collection[str] = OUTLETS,
    allowed_lateness: timedelta = timedelta(0),
    load_id: str | None = None,
) -> DataFrame:
    """Run ``load_incremental`` on the records that pass validation.

    Falls back to a full refresh if bronze already contains invalid rows. Such a row may have
    superseded a valid version of its article, which the high-water mark would filter out.
    """
    valid_articles = filter_valid_articles(raw_articles, sources)
    if filter_invalid_articles(bronze.read(), sources).isEmpty():
        return load_incremental(bronze, valid_articles, allowed_lateness, load_id)
    return load_full_refresh(bronze, valid_articles)


def load_daily_batches(
    bronze: Table, raw_articles: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Apply the equivalent of one ``load_incremental`` per ``loaded_at`` day in a single upsert."""
    return bronze.upsert(
        get_daily_upsert_rows(raw_articles, bronze.read()), ARTICLE_KEY, load_id
    )


def build_silver(warehouse: Warehouse) -> DataFrame:
    """Overwrite silver with a shallow clone of the current bronze table.

    Bronze already holds one row per article for all sources, so silver references its files
    instead of copying them. Later bronze loads do not affect silver.
    """
    articles = warehouse.bronze.require()
    warehouse.silver.share_rows_of(warehouse.bronze)
    return articles


def build_clean_silver(
    warehouse: Warehouse, sources: Collection[str] = OUTLETS
) -> DataFrame:
    """Overwrite silver with bronze deduplicated by link. Bronze must hold only valid articles.

    Also overwrites the article quarantine table with the invalid raw rows and the articles dropped
    as duplicates of another source's link.
    """
    bronze = warehouse.bronze.require()
    silver = warehouse.silver.replace(latest_per_link(bronze))
    invalid_articles = filter_invalid_articles(
        warehouse.raw.read().select(*schemas.ARTICLES.names), sources
    )
    warehouse.article_quarantine.replace(
        invalid_articles.unionByName(find_duplicate_link_articles(bronze, silver))
    )
    return silver
