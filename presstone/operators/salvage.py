"""Recover entries from malformed RSS responses that fail XML parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from presstone.functions.markup import unescape_html
from presstone.functions.payloads import XML_CDATA, XML_COMMENT
from presstone.functions.text import trim_whitespace
from presstone.functions.times import normalize_timestamp

# Maps each entry field to the RSS item tag that it is read from.
_FIELD_TAGS = {
    "headline": "title",
    "link": "link",
    "body": "description",
    "date_text": "pubDate",
}

# Tags inside CDATA sections and comments are literal text, so each pattern consumes those first.
_CDATA_OR_COMMENT = f"{XML_CDATA}|{XML_COMMENT}"
_UNCLOSED_CDATA = r"<!\[CDATA\[.*+"
_ATTRIBUTES = r"(?:\s[^<>]*?)?"
_ITEM = (
    rf"(?s){_CDATA_OR_COMMENT}|(<item{_ATTRIBUTES}>"
    rf"(?:[^<]++|{_CDATA_OR_COMMENT}|{_UNCLOSED_CDATA}|<(?!/?item[\s/>]))*+(?:</item\s*>)?)"
)
_TAG_NAMES = "|".join(_FIELD_TAGS.values())
_FIELD = (
    rf"(?s){_CDATA_OR_COMMENT}|{_UNCLOSED_CDATA}|(<({_TAG_NAMES}){_ATTRIBUTES}"
    rf"(?:/>|>(?:[^<]++|{_CDATA_OR_COMMENT}|<(?!/?(?:{_TAG_NAMES})[\s>]))*+</\2\s*>))"
)
_TOKEN = rf"(?s){_CDATA_OR_COMMENT}|[^<]++|<"
_BARE_AMPERSAND = r"&(?!#?\w+;)"
_CONTROL_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def recover_entries(responses: DataFrame) -> DataFrame:
    """Extract the recoverable entries from parsed feed responses that are flagged as malformed.

    Items are parsed independently, so an error affects at most the field that contains it. HTML
    entities, bare ampersands, control characters and stray tags are tolerated. A field is extracted
    only if its closing tag is present, so truncated text is never treated as complete. ``complete``
    indicates whether the item itself was closed; an unclosed item is kept only if it has a link.
    """
    item_matches = array_remove(regexp_extract_all("payload", lit(_ITEM), 1), "")
    items = (
        responses.filter(col("fault") == "malformed")
        .select("payload_id", "source", posexplode(item_matches).alias("index", "item"))
        .withColumn("fields", regexp_extract_all("item", lit(_FIELD), 1))
        .withColumns({field: _escaped_text(tag) for field, tag in _FIELD_TAGS.items()})
        .withColumns(
            {field: trim_whitespace(unescape_html(col(field))) for field in _FIELD_TAGS}
        )
    )
    is_complete = col("item").rlike(r"</item\s*>\z")
    return items.filter(is_complete | (col("link") != "")).select(
        "payload_id",
        (col("index") + 1).alias("position"),
        "source",
        "headline",
        "link",
        "body",
        normalize_timestamp(col("date_text")).alias("published_at"),
        is_complete.alias("complete"),
    )


def _escaped_text(tag: str) -> Column:
    """Return the content of an item's ``tag``, escaped so that unescaping once yields its text."""

    def escape_token(token: Column) -> Column:
        cdata_text = token.substr(
            lit(len("<![CDATA[") + 1), length(token) - len("<![CDATA[]]>")
        )
        return (
            when(
                token.startswith("<![CDATA["), regexp_replace(cdata_text, "&", "&amp;")
            )
            .when(token.startswith("<!--"), "")
            .otherwise(regexp_replace(token, _BARE_AMPERSAND, "&amp;"))
        )

    element = get(F.filter("fields", lambda markup: markup.startswith(f"<{tag}")), 0)
    content = regexp_replace(element, rf"\A<[^>]*>|</[^<]*\z|{_CONTROL_CHARACTERS}", "")
    return array_join(
        transform(regexp_extract_all(content, lit(_TOKEN), 0), escape_token), ""
    )
