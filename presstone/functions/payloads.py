"""Schemas for the outlets' response payloads, and column expressions that parse their entries.

Each parser returns an array of entries with the same five fields, regardless of source format. The
array is null if the response is malformed, and empty if it is well-formed but has no entries.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    from_xml,
    get,
    instr,
    lit,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from presstone.functions.binding import evaluate_once

# Entry schemas for each source format, limited to the fields that are used.
CONTENT_API_RESULT = """STRUCT<
    webTitle: STRING, webUrl: STRING, webPublicationDate: STRING,
    fields: STRUCT<trailText: STRING>>"""
SEARCH_API_DOCUMENT = """STRUCT<
    headline: STRUCT<main: STRING>, web_url: STRING, pub_date: STRING,
    abstract: STRING, lead_paragraph: STRING>"""
RSS_ITEM = "STRUCT<title: STRING, link: STRING, description: STRING, pubDate: STRING>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

XML_CDATA = r"<!\[CDATA\[.*?\]\]>"
XML_COMMENT = r"<!--.*?-->"

_XML_MISC = rf"\s++|{XML_COMMENT}|<\?.*?\?>"
_DOCTYPE = r"<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*)?>"
_RSS_START = rf"(?s)\A\x{{FEFF}}?(?:{_XML_MISC}|{_DOCTYPE})*+<rss(?=[\s/>])"
_RSS_CONTENT = rf"(?:[^<]++|{XML_CDATA}|{XML_COMMENT}|<(?!!|/rss\s*>))*+"
_XML_END = rf"(?:{_XML_MISC})*+\z"


def content_api_entries(payload: Column) -> Column:
    """Parse the results of a content API response."""
    return _parse_json_entries(
        payload,
        "results",
        CONTENT_API_RESULT,
        lambda result: _build_entry(
            headline=result["webTitle"],
            link=result["webUrl"],
            body=result["fields"]["trailText"],
            date_text=result["webPublicationDate"],
        ),
    )


def search_api_entries(payload: Column) -> Column:
    """Parse the documents in one page of search API results."""
    return _parse_json_entries(
        payload,
        "docs",
        SEARCH_API_DOCUMENT,
        lambda document: _build_entry(
            headline=document["headline"]["main"],
            link=document["web_url"],
            body=document["abstract"],
            date_text=document["pub_date"],
            lead=document["lead_paragraph"],
        ),
    )


def rss_entries(payload: Column) -> Column:
    """Parse the items of an RSS 2.0 feed, decoding XML escapes, unwrapping CDATA and trimming text.

    DTDs are never processed, since they allow external file access (XXE) and unbounded entity
    expansion. A feed that uses a custom entity is therefore treated as malformed.
    """

    def item_to_entry(item: Column) -> Column:
        return _build_entry(
            headline=item["title"],
            link=item["link"],
            body=item["description"],
            date_text=item["pubDate"],
        )

    def extract_entries(feed: Column) -> Column:
        items = coalesce(feed["channel"]["item"], array())
        return when(feed["unparsed"].isNull(), transform(items, item_to_entry))

    schema = f"channel STRUCT<item: ARRAY<{RSS_ITEM}>>, unparsed STRING"
    parsed = from_xml(payload, schema, {"columnNameOfCorruptRecord": "unparsed"})
    return when(_has_single_rss_root(payload), evaluate_once(parsed, extract_entries))


def _has_single_rss_root(payload: Column) -> Column:
    """Check for an ``rss`` root and no trailing content; Spark's XML reader checks neither."""
    tail = substr(payload, instr(payload, "</rss"))
    fast_path_match = payload.rlike(_RSS_START) & tail.rlike(
        rf"(?s)\A</rss\s*>{_XML_END}"
    )
    # A full scan is needed only for a self-closing root or a closing tag embedded in text.
    return fast_path_match | payload.rlike(
        rf"{_RSS_START}(?:[^>]*/>|{_RSS_CONTENT}</rss\s*>){_XML_END}"
    )


def _parse_json_entries(
    payload: Column,
    array_field: str,
    element_schema: str,
    to_entry: Callable[[Column], Column],
) -> Column:
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the
    # payload in an array between two sentinels and require exactly one value between them. The
    # sentinels hold the payload's hash, which the payload itself cannot contain.
    payload_hash = xxhash64(payload).cast("string")
    sentinel = concat(lit('{"seal":"'), payload_hash, lit('"}'))
    wrapped = concat(
        lit("["), sentinel, lit(","), payload, lit(","), sentinel, lit("]")
    )
    part_schema = f"STRUCT<response: STRUCT<{array_field}: ARRAY<{element_schema}>>, seal: STRING>"

    def parse(text: Column, schema: str) -> Column:
        return from_json(text, schema, _STRICT_JSON_OPTIONS)

    def to_entries_if(sentinels_match: Column, elements: Column) -> Column:
        return when(sentinels_match, transform(coalesce(elements, array()), to_entry))

    # Spark marks both type mismatches and syntax errors as corrupt records, and one bad element may
    # drop the whole array. Re-parse corrupt records as raw strings, which fails only on syntax
    # errors, then parse each element individually.
    def parse_per_element(raw_parts: Column) -> Column:
        document = parse(
            get(raw_parts, 1), f"response STRUCT<{array_field}: ARRAY<STRING>>"
        )
        elements = transform(
            document["response"][array_field], lambda text: parse(text, element_schema)
        )
        return to_entries_if(
            parse(get(raw_parts, 2), "seal STRING")["seal"] == payload_hash, elements
        )

    def extract_entries(envelope: Column) -> Column:
        header, document, trailer = (
            get(envelope["parts"], index) for index in range(3)
        )
        sentinels_match = (header["seal"] == payload_hash) & (
            trailer["seal"] == payload_hash
        )
        fast_path = to_entries_if(sentinels_match, document["response"][array_field])
        fallback = evaluate_once(parse(wrapped, "ARRAY<STRING>"), parse_per_element)
        return when(envelope["unparsed"].isNull(), fast_path).otherwise(fallback)

    envelope = concat(lit('{"parts":'), wrapped, lit("}"))
    parsed = parse(envelope, f"parts ARRAY<{part_schema}>, unparsed STRING")
    return when(payload.rlike(r"\A\s*\{"), evaluate_once(parsed, extract_entries))


def _build_entry(
    headline: Column,
    link: Column,
    body: Column,
    date_text: Column,
    lead: Column | None = None,
) -> Column:
    return struct(
        headline.alias("headline"),
        link.alias("link"),
        body.alias("body"),
        lit(lead).cast("string").alias("lead"),
        date_text.alias("date_text"),
    )
