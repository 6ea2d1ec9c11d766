"""Column expressions that convert HTML to plain text."""

import json
import zlib
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    crc32,
    decode,
    from_json,
    get,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from presstone.functions.binding import evaluate_once

# Matches the rest of a tag after its name. A tag ends at the next '>' and an element at its next
# closing tag; anything unclosed extends to the end of the page.
_TAG_SUFFIX = r"(?![^\s/>])[^>]*+>?"
_HIDDEN_CONTENT = rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style){_TAG_SUFFIX}.*?(?:</\1{_TAG_SUFFIX}|\z))"
_BOILERPLATE = rf"(?is)<(nav|footer){_TAG_SUFFIX}.*?(?:</\1{_TAG_SUFFIX}|\z)"
_MAIN_CONTENT = rf"(?is)\A(?:.*?<(article){_TAG_SUFFIX}|.*?<(body){_TAG_SUFFIX}|)(.*?)(?:</(?:\1|\2){_TAG_SUFFIX}|\z)"
_LINE_BREAK_TAG = (
    rf"(?i)</?(?:p|div|br|li|ul|ol|blockquote|section|main|tr|h[1-6]){_TAG_SUFFIX}"
)
_ANY_TAG = r"<(?![^A-Za-z/!?])[^>]*+>?"

# Line break sentinel used during entity decoding: it is whitespace, and no entity decodes to it.
_NEXT_LINE = "\x85"
_SPACE = rf"[\s&&[^{_NEXT_LINE}]]"
_COLLAPSIBLE_SPACE = rf"(?U){_SPACE}(?:{_SPACE}+|(?<! ))"

# After an ampersand, match a numeric or complete named reference, falling back to the longest
# legacy entity name, which needs no semicolon.
_CHAR_REFERENCE = r"\A(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z0-9]++;)"
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_LEGACY_ENTITY = rf"\A(?:{'|'.join(_LEGACY_ENTITY_NAMES)})"
# Spark map lookups are linear scans, so entity names are hash-bucketed into this many small maps.
_NUM_ENTITY_MAPS = 128


def unescape_html(text: Column) -> Column:
    """Decode named and numeric character references in a single pass, following HTML5 rules."""

    def decode_segment(segment: Column, index: Column) -> Column:
        def replace_reference(reference: Column) -> Column:
            is_numeric = reference.startswith("#")
            character = when(
                is_numeric, _decode_numeric_reference(reference)
            ).otherwise(_named(reference))
            return concat(character, substr(segment, length(reference) + 1))

        references = (
            regexp_extract(segment, pattern, 0)
            for pattern in (_CHAR_REFERENCE, _LEGACY_ENTITY)
        )
        decoded = get(
            array_compact(transform(array(*references), replace_reference)), 0
        )
        unchanged = concat(lit("&"), segment)
        return when(index == 0, segment).otherwise(coalesce(decoded, unchanged))

    return array_join(transform(split(text, "&"), decode_segment), "")


def strip_html(text: Column) -> Column:
    """Replace tags with spaces and decode entities in a teaser or headline."""
    return unescape_html(regexp_replace(text, _ANY_TAG, " "))


def extract_main_text(page: Column) -> Column:
    """Extract a page's article text, one line per block, or null if the page has no text.

    Comments, scripts, styles, navigation and footers are removed. Text is taken from the first
    ``article`` element, falling back to ``body`` and then to all remaining content.
    """
    page = regexp_replace(page, _HIDDEN_CONTENT, "")
    page = regexp_replace(page, _BOILERPLATE, "")
    content = regexp_extract(page, _MAIN_CONTENT, 3)
    content = replace(content, lit(_NEXT_LINE), lit(" "))
    content = regexp_replace(content, _LINE_BREAK_TAG, _NEXT_LINE)
    text = unescape_html(regexp_replace(content, _ANY_TAG, ""))
    text = regexp_replace(text, _COLLAPSIBLE_SPACE, " ")
    text = regexp_replace(text, f" ?{_NEXT_LINE}[ {_NEXT_LINE}]*", "\n")
    return nullif(btrim(text, lit(" \n")), lit(""))


def _named(name: Column) -> Column:
    buckets: list[dict[str, str]] = [{} for _ in range(_NUM_ENTITY_MAPS)]
    for entity_name, characters in html5.items():
        buckets[zlib.crc32(entity_name.encode()) % _NUM_ENTITY_MAPS][
            entity_name
        ] = characters
    lookup = from_json(lit(json.dumps(buckets)), "ARRAY<MAP<STRING, STRING>>")
    return try_element_at(
        lookup[(crc32(name.cast("binary")) % _NUM_ENTITY_MAPS).cast("int")], name
    )


def _decode_numeric_reference(reference: Column) -> Column:
    """Decode a numeric character reference. Values 128 to 159 are interpreted as Windows-1252."""
    cp1252_chars = "".join(
        bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
    )

    def decode_code_point(code_point: Column) -> Column:
        is_invalid = ~code_point.between(1, 0x10FFFF) | code_point.between(
            0xD800, 0xDFFF
        )
        hex_with_bom = concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0"))
        return (
            when(is_invalid, "\ufffd")
            .when(
                code_point.between(128, 159),
                substr(lit(cp1252_chars), code_point - 127, lit(1)),
            )
            .otherwise(decode(unhex(hex_with_bom), "UTF-32"))
        )

    # Eight significant digits already exceed the maximum code point, so the rest can be ignored.
    digits = regexp_extract(reference, r"#[xX]?0*([0-9a-fA-F]{1,8})", 1)
    decimal = when(reference.rlike("[xX]"), conv(digits, 16, 10)).otherwise(digits)
    return evaluate_once(decimal.cast("long"), decode_code_point)
