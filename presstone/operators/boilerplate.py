"""Article text extraction for any page layout, without publisher-specific rules.

Boilerplate is detected using three signals:

1. Markup: a block is mostly links, or is inside an element marked as navigation, an advert, etc.
2. Repetition: the same text appears alongside many different articles on one site.
3. Position: the block is outside the article's container element.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    exists,
    explode,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    size,
    struct,
    substring_index,
    transform,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from presstone.functions.binding import evaluate_once
from presstone.functions.page_blocks import extract_page_blocks
from presstone.operators.joins import salted_join
from presstone.sources.scratch import stage

# Tags, and keywords in class, id and role attributes, that identify boilerplate elements.
_BOILERPLATE_TAGS = ("aside", "dialog", "figure", "footer", "nav")
_BOILERPLATE_NAMES = (
    r"(?i)(?<![a-z]|(?:has|no|with)[-_])"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent"
    r"|contentinfo|cookies?|footer|masthead|menu|nav\w*|newsletter|popular|promo\w*|recommended"
    r"|related|share|sidebar|social|sponsor\w*|subscribe|teasers?|trending)(?![a-z])"
)

_STORY_TAGS = ("article", "main")
_LAYOUT_TAGS = ("body", "center", "div", "td")

# A layout element needs multiple blocks and this fraction of the page's text to be the container.
_STORY_SHARE = 0.8
# Semantic elements (article, main) need only this fraction.
_MARKED_STORY_SHARE = 0.1
# Shorter blocks, such as labels and bylines, are ignored when locating a page's prose.
_MIN_PROSE_LENGTH = 40

# Minimum count and fraction of a site's articles a block must appear in to be template text.
_MIN_TEMPLATE_STORIES = 3
_MIN_TEMPLATE_SHARE = 0.25


def extract_main_content(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with ``site`` and ``main_text`` (null if no content is found).

    Requires a ``url`` column; other columns are preserved. Repeated blocks are counted by hash, and
    each page is joined with only the hashes of its own repeated blocks.
    """
    passthrough_cols = [column for column in pages.columns if column != "html"]
    parsed = stage(
        pages.withColumn("_page", extract_page_blocks(col("html")))
        .select(*passthrough_cols, "_page.*")
        .transform(_remove_boilerplate)
        .select(
            *passthrough_cols,
            lower(try_parse_url("url", lit("HOST"))).alias("site"),
            monotonically_increasing_id().alias("page"),
            "blocks",
            "elements",
        )
    )

    def is_not_template(block: Column) -> Column:
        return ~array_contains("template", xxhash64(block["text"])).eqNullSafe(True)

    return (
        parsed.join(_find_template_blocks(parsed), "page", "left")
        .withColumn("blocks", F.filter("blocks", is_not_template))
        .transform(_select_story_blocks)
        .withColumn("main_text", array_join("blocks.text", "\n"))
        .select(
            *passthrough_cols, "site", nullif("main_text", lit("")).alias("main_text")
        )
    )


def _remove_boilerplate(pages: DataFrame) -> DataFrame:
    """Drop link-heavy blocks and blocks inside boilerplate elements.

    Layout wrappers can also have boilerplate names. Name matches are therefore ignored on elements
    that wrap ``main``, and for as many nesting levels as needed to retain some prose.
    """

    def has_boilerplate_name(element: Column) -> Column:
        wraps_main = exists(
            "_mains", lambda main: _contains_position(element, main["first"])
        )
        return (
            element["names"].rlike(_BOILERPLATE_NAMES)
            & (element["tag"] != "body")
            & ~wraps_main
        )

    def get_depth(elements_col: str, block: Column) -> Column:
        return size(
            F.filter(
                elements_col,
                lambda element: _contains_position(element, block["place"]),
            )
        )

    def is_content(block: Column) -> Column:
        is_link_heavy = 2 * block["link_length"] > length(block["text"])
        return ~is_link_heavy & (get_depth("_tagged", block) == 0)

    def get_prose_depth(block: Column) -> Column:
        return when(
            length(block["text"]) >= _MIN_PROSE_LENGTH, get_depth("_named", block)
        )

    def is_within_depth_limit(block: Column) -> Column:
        return get_depth("_named", block) <= col("_excused")

    return (
        pages.withColumns(
            {
                "_tagged": _filter_elements_by_tag(*_BOILERPLATE_TAGS),
                "_mains": _filter_elements_by_tag("main"),
            }
        )
        .withColumn("_named", F.filter("elements", has_boilerplate_name))
        .withColumn("blocks", F.filter("blocks", is_content))
        .withColumn(
            "_excused", zeroifnull(array_min(transform("blocks", get_prose_depth)))
        )
        .withColumn("blocks", F.filter("blocks", is_within_depth_limit))
    )


def _find_template_blocks(pages: DataFrame) -> DataFrame:
    """Return the hashes of the site ``template`` blocks found on each ``page``.

    Duplicates and revisions of an article must not make its paragraphs look like template text, so
    articles are counted both by distinct URL and by distinct longest block, using the lower count.
    """
    page_hashes = pages.select(
        "page",
        "site",
        xxhash64(substring_index("url", "#", 1)).alias("address"),
        xxhash64(_get_longest_block()["text"]).alias("story"),
        transform("blocks.text", lambda text: xxhash64(text)).alias("hashes"),
    ).filter(array_size("hashes") > 0)
    story_count = least(count_distinct("address"), count_distinct("story"))
    blocks = page_hashes.withColumn("hash", explode("hashes"))
    repeated_blocks = (
        blocks.groupBy("site", "hash")
        .agg(story_count.alias("stories"))
        .filter(col("stories") >= _MIN_TEMPLATE_STORIES)
    )
    site_counts = page_hashes.groupBy("site").agg(story_count.alias("site_stories"))
    is_common = col("stories") >= _MIN_TEMPLATE_SHARE * col("site_stories")
    join_key = struct("site", "hash").alias("in_site")
    template_keys = stage(
        repeated_blocks.join(stage(site_counts), "site")
        .filter(is_common)
        .select(join_key)
    )
    return (
        salted_join(
            blocks.select("page", "hash", join_key),
            template_keys,
            "in_site",
            "left_semi",
        )
        .groupBy("page")
        .agg(collect_set("hash").alias("template"))
    )


def _select_story_blocks(pages: DataFrame) -> DataFrame:
    """Keep the blocks inside the article's container element, or all blocks if none qualifies.

    Prefer the ``article`` with the most text, then ``main``, then the innermost layout container.
    """

    def with_text_length(element: Column) -> Column:
        return struct(
            _total_text_length(_get_element_blocks(element)).alias("length"),
            element.alias("it"),
        )

    def find_longest_element(tag: str) -> Column:
        def keep_if_long_enough(longest: Column) -> Column:
            return when(
                longest["length"] >= _MARKED_STORY_SHARE * col("_length"), longest["it"]
            )

        return evaluate_once(
            array_max(transform(_filter_elements_by_tag(tag), with_text_length)),
            keep_if_long_enough,
        )

    def keep_first_container(acc: Column, element: Column) -> Column:
        def keep_if_container(blocks: Column) -> Column:
            has_most_text = _total_text_length(blocks) >= _STORY_SHARE * col("_length")
            return when(has_most_text & (size(blocks) > 1), element)

        return coalesce(
            acc, evaluate_once(_get_element_blocks(element), keep_if_container)
        )

    def get_container_blocks(container: Column) -> Column:
        return when(container.isNull(), col("blocks")).otherwise(
            _get_element_blocks(container)
        )

    null_element = lit(None).cast(pages.schema["elements"].dataType.elementType)
    innermost = aggregate(
        _filter_elements_by_tag(*_LAYOUT_TAGS), null_element, keep_first_container
    )
    container = coalesce(*map(find_longest_element, _STORY_TAGS), innermost)
    pages_with_length = pages.withColumn("_length", _total_text_length(col("blocks")))
    return pages_with_length.withColumn(
        "blocks", evaluate_once(container, get_container_blocks)
    )


def _filter_elements_by_tag(*tags: str) -> Column:
    return F.filter("elements", lambda element: element["tag"].isin(*tags))


def _contains_position(element: Column, position: Column) -> Column:
    return position.between(element["first"], element["last"])


def _get_element_blocks(element: Column) -> Column:
    return F.filter("blocks", lambda block: _contains_position(element, block["place"]))


def _get_longest_block() -> Column:
    blocks_with_length = transform(
        "blocks", lambda b: struct(length(b["text"]), b.alias("block"))
    )
    return array_max(blocks_with_length)["block"]


def _total_text_length(blocks: Column) -> Column:
    return aggregate(blocks, lit(0), lambda total, block: total + length(block["text"]))
