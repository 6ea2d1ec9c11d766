"""Parse landed responses into entries, and record rejection reasons for invalid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    explode,
    explode_outer,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    transform,
    try_divide,
    when,
)

from presstone.functions.payloads import (
    content_api_entries,
    rss_entries,
    search_api_entries,
)
from presstone.functions.text import trim_whitespace
from presstone.functions.times import normalize_timestamp
from presstone.operators.keyed import first_per_key
from presstone.outlets import (
    CONTENT_API,
    FEED_FORMATS,
    OUTLETS,
    SEARCH_API,
    Outlets,
    filter_outlets_by_format,
)
from presstone.sources.scratch import stage

_PARSERS = {
    (CONTENT_API,): content_api_entries,
    (SEARCH_API,): search_api_entries,
    FEED_FORMATS: rss_entries,
}


def is_from_outlets(outlets: Outlets) -> Column:
    """Check whether a row's source exactly matches one of these outlets."""
    return col("source").isin(*outlets)


def parse_responses(payloads: DataFrame, outlets: Outlets = OUTLETS) -> DataFrame:
    """Parse each response according to its outlet's format, in one pass and without a shuffle.

    The result keeps one row per response and adds:

    - ``entries`` and ``entry_count``: the parsed entries and their count; null if invalid.
    - ``fault``: why the response is invalid: unknown_source, http_error, empty or malformed.
    - ``undated``: the 1-based positions of entries without a parseable date.

    ``payload`` is retained only where needed to diagnose a fault or an undated entry.
    """
    payload = col("payload")
    entries = when(col("http_status") != 200, None)
    for formats, parse_entries in _PARSERS.items():
        if matching_outlets := filter_outlets_by_format(*formats, outlets=outlets):
            entries = entries.when(
                is_from_outlets(matching_outlets), parse_entries(payload)
            )
    fault = (
        when(~is_from_outlets(outlets), "unknown_source")
        .when(col("http_status") != 200, "http_error")
        .when(payload.isNull() | (payload == ""), "empty")
        .when(isnull("entries"), "malformed")
    )
    undated_positions = transform(
        "entries", lambda entry, i: when(entry["published_at"].isNull(), i + 1)
    )
    is_rejected = isnotnull("fault") | (array_size("undated") > 0)
    return (
        payloads.withColumn("entries", _parse_entry_dates(entries))
        .withColumns(
            {
                "entry_count": array_size("entries"),
                "fault": fault,
                "undated": array_compact(undated_positions),
            }
        )
        .withColumn("payload", when(is_rejected, payload))
    )


def parse_feed_files(feed_files: DataFrame) -> DataFrame:
    """Replace each feed file's ``payload`` with its parsed ``entries``, or null if unparseable."""
    payload = col("payload")
    entries = when(is_valid_utf8(payload), _parse_entry_dates(rss_entries(payload)))
    return feed_files.withColumn("entries", entries).drop("payload")


def explode_entries(responses: DataFrame, *columns: str) -> DataFrame:
    """Return one row per entry, with its 1-based ``position`` and the given response columns."""
    exploded = responses.select(
        *columns, posexplode_outer("entries").alias("index", "entry")
    )
    # A non-outer explode would make Spark add a filter that parses every response a second time.
    return exploded.filter(isnotnull("index")).select(
        *columns, (col("index") + 1).alias("position"), "entry.*"
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response that is invalid or has undated entries, with its raw payload.

    ``positions`` lists the undated entries; position 0 denotes the whole response.
    """
    fault_rejection = struct(
        col("fault").alias("reason"), array(lit(0)).alias("positions")
    )
    undated_rejection = struct(
        lit("undated").alias("reason"), col("undated").alias("positions")
    )
    rejections = when(isnotnull("fault"), array(fault_rejection)).when(
        array_size("undated") > 0, array(undated_rejection)
    )
    return responses.select("payload_id", "source", inline(rejections), "payload")


def explode_rejects(rejected: DataFrame) -> DataFrame:
    """Return one row per invalid response and per undated entry."""
    position = explode("positions").alias("position")
    return rejected.select("payload_id", position, "source", "reason")


def poll_overlap(responses: DataFrame) -> DataFrame:
    """Compute the fraction of previously seen links in each poll (``batch_id``) of an outlet.

    A feed lists only its latest entries, so an overlap of 0 after the first poll means articles may
    have been missed between polls, while an overlap near 1 means the outlet is polled too often.
    A poll with no links is also a coverage gap, and has a null overlap. If any response in the poll
    was invalid, ``fault`` holds one of the reasons.
    """
    min_aggregates = [F.min(column).alias(column) for column in ("fetched_at", "fault")]
    poll_links = stage(
        responses.withColumn("link", explode_outer("entries.link"))
        .groupBy("source", "batch_id", "link")
        .agg(*min_aggregates)
    )
    polls = poll_links.groupBy("source", "batch_id").agg(
        *min_aggregates, count("link").alias("links")
    )
    non_null_links = poll_links.filter(isnotnull("link"))
    first_seen = first_per_key(
        non_null_links, ["source", "link"], ["fetched_at", "batch_id"]
    )
    new_link_counts = first_seen.groupBy("source", "batch_id").agg(
        count("*").alias("new_links")
    )
    return (
        polls.join(new_link_counts, ["source", "batch_id"], "left")
        .fillna(0, ["new_links"])
        .withColumn("overlap", 1 - try_divide("new_links", "links"))
    )


def _parse_entry_dates(entries: Column) -> Column:
    def clean_date_text(entry: Column) -> Column:
        text = trim_whitespace(entry["date_text"])
        return entry.withField("date_text", when(text != "", text))

    def parse_published_at(entry: Column) -> Column:
        return entry.withField("published_at", normalize_timestamp(entry["date_text"]))

    return transform(transform(entries, clean_date_text), parse_published_at)
