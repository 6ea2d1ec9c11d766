"""Paginated searches: select valid pages and results, and audit why each search ended.

These operators take parsed responses. Each search is identified by its ``batch_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from presstone.functions.text import is_blank
from presstone.operators.joins import salted_join
from presstone.operators.keyed import first_per_key
from presstone.operators.responses import explode_entries

RESULT_LIMIT = 100


def first_n_results(responses: DataFrame, limit: int = RESULT_LIMIT) -> DataFrame:
    """Return each search's first ``limit`` entries by page and position, up to its first empty page.

    The window processes only page sizes. Every contributing page has at least one entry, so only
    the first ``limit`` pages are needed, and Spark drops the rest before the shuffle.
    """
    page_window = Window.partitionBy("batch_id").orderBy("page")
    page_offset = F.sum("entry_count").over(page_window) - col("entry_count")
    page_limits = (
        _usable_pages(responses)
        .withColumn("rank", row_number().over(page_window))
        .filter(col("rank") <= limit)
        .select(
            "payload_id",
            (limit - page_offset).alias("room"),
            F.min("entry_count").over(page_window).alias("smallest_page"),
        )
        .filter((col("room") > 0) & (col("smallest_page") > 0))
    )
    selected_pages = responses.join(page_limits, "payload_id")
    within_limit = selected_pages.withColumn(
        "entries", F.slice("entries", 1, col("room").cast("int"))
    )
    return explode_entries(within_limit, "payload_id", "source", "batch_id")


def fallback_body(abstract: Column, lead: Column) -> Column:
    """Return the abstract, falling back to the lead paragraph if blank. A null abstract stays null."""
    return when(is_blank(abstract), coalesce(lead, lit(""))).otherwise(abstract)


def drop_blank_body(entries: DataFrame) -> DataFrame:
    """Drop entries with a blank body, keeping those with a null body."""
    return entries.filter(~is_blank(col("body")))


def search_results(responses: DataFrame, limit: int = RESULT_LIMIT) -> DataFrame:
    """Return the search entries to load as articles. Blank entries still count toward the limit."""
    body = fallback_body(col("body"), col("lead"))
    return drop_blank_body(first_n_results(responses, limit).withColumn("body", body))


def search_paging_audit(responses: DataFrame, limit: int = RESULT_LIMIT) -> DataFrame:
    """Count each search's responses, pages, documents and articles, and report why it ended."""
    response_counts = responses.groupBy("batch_id").agg(
        count("*").alias("responses"),
        count_if(col("http_status") == 429).alias("rate_limited"),
    )
    pages = _usable_pages(responses)
    first_empty_pages = pages.groupBy("batch_id").agg(
        F.min(when(col("entry_count") == 0, col("page"))).alias("empty_page")
    )
    precedes_empty_page = isnull("empty_page") | (col("page") < col("empty_page"))
    page_stats = (
        salted_join(pages, first_empty_pages, "batch_id")
        .groupBy("batch_id")
        .agg(
            count_if(precedes_empty_page).alias("pages_read"),
            F.sum(when(precedes_empty_page, col("entry_count"))).alias("documents"),
            bool_or(isnotnull("empty_page")).alias("exhausted"),
        )
    )
    article_counts = (
        search_results(responses, limit)
        .groupBy("batch_id")
        .agg(count("*").alias("articles"))
    )
    stop_reason = (
        when(col("documents") >= limit, "limit")
        .when(col("exhausted"), "exhausted")
        .otherwise("incomplete")
    )
    return (
        response_counts.join(page_stats, "batch_id", "left")
        .join(article_counts, "batch_id", "left")
        .fillna(0, ["pages_read", "documents", "articles"])
        .withColumn("ending", stop_reason)
        .drop("exhausted")
    )


def _usable_pages(responses: DataFrame) -> DataFrame:
    """Return the earliest valid response for each page of each search, without its entries."""
    valid_responses = responses.filter(isnull("fault"))
    page_sizes = valid_responses.select(
        "batch_id", "page", "fetched_at", "payload_id", "entry_count"
    )
    return first_per_key(page_sizes, ["batch_id", "page"], ["fetched_at", "payload_id"])
