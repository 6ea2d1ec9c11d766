"""Detect benchmark contamination in a corpus with a positional inverted index, using only Spark.

A word is a run of digits, ASCII letters and non-ASCII characters; only A to Z are lowercased.
Benchmark items are split into sliding windows (n-grams) of ``width`` words; a shorter item with at
least one word forms a single window. Words and windows are compared by 64-bit hashes.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from presstone.llm.corpus import stage_for_join, row_key
from presstone.operators.joins import salted_join
from presstone.sources.scratch import stage

WINDOW_WORDS = 13

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# Postings are joined within position buckets of this size, so the cost of a document that repeats
# one word many times is linear in its length rather than quadratic.
_POSITION_BUCKET_SIZE = 32
_OCCURRENCE_KEY = ["document", "window", "start"]


@dataclass(frozen=True)
class PositionalIndex:
    """A materialized inverted index that can be reused across benchmarks.

    ``postings`` has the ``term``, ``document`` and ``position`` of every word. ``documents`` has
    the ``document`` key and ``doc_id`` of every row.
    """

    postings: DataFrame
    documents: DataFrame


def build_index(documents: DataFrame) -> PositionalIndex:
    """Index every word of ``text``. Null text produces no postings.

    Each task indexes its own partition and writes the postings sorted by term. This avoids a
    shuffle and spreads the posting list of a very frequent word across all files.
    """
    # Compute the key in a separate select; next to the explode, it would be evaluated per word.
    keyed = documents.select(row_key().alias("document"), "doc_id", "text")
    words = keyed.select("document", posexplode(_tokenize()).alias("position", "word"))
    postings = words.select(
        _hash_term(col("word")).alias("term"), "document", "position"
    )
    return PositionalIndex(
        stage(postings.sortWithinPartitions("term")), keyed.drop("text")
    )


def build_benchmark_windows(items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return each item's distinct windows as ``item_id``, the ``window`` key and its ``terms``."""
    hashed = items.select(
        "item_id", transform(_tokenize(), _hash_term).alias("all_terms")
    )
    starts = sequence(lit(1), greatest(size("all_terms") - width + 1, lit(1)))
    slices = transform(starts, lambda start: F.slice("all_terms", start, width))
    windows = hashed.filter(size("all_terms") > 0).select(
        "item_id", explode(slices).alias("terms")
    )
    return stage(windows.withColumn("window", xxhash64("terms")).distinct())


def find_matches(
    index: PositionalIndex, windows: DataFrame, slop: int = 0
) -> DataFrame:
    """Find all window matches: ``document``, ``window``, ``start``, ``width``, ``distance``.

    An occurrence of the window's rarest term anchors its start. It is a proximity match if every
    other term is within ``slop`` of its expected position, and ``distance`` is the largest of
    these shifts. Distance 0 is an exact phrase match.

    The posting lists of the two rarest terms are intersected first, so the long lists of frequent
    terms are only needed for the few remaining candidate documents.
    """
    window_terms = _rank_terms_by_rarity(index, windows)
    rarest = stage_for_join(window_terms.filter(col("rarity") == 1))
    second_rarest = stage_for_join(
        window_terms.filter(col("rarity") == least(lit(2), "width"))
    )
    start = (col("position") - col("offset")).alias("start")
    anchored = index.postings.join(rarest, "term").select("document", "window", start)
    candidates = stage(
        _intersect_postings(anchored, second_rarest, index.postings, slop).select(
            _OCCURRENCE_KEY
        )
    )
    candidate_docs = stage_for_join(candidates.select("document").distinct())
    postings = index.postings.join(candidate_docs, "document", "semi")
    return (
        _intersect_postings(candidates, stage_for_join(window_terms), postings, slop)
        .groupBy(*_OCCURRENCE_KEY, "width")
        .agg(count("*").alias("found"), F.max("shift").alias("distance"))
        .filter(col("found") == col("width"))
        .drop("found")
    )


def measure_contamination(
    documents: DataFrame,
    items: DataFrame,
    width: int = WINDOW_WORDS,
    inverse_threshold: int = 20,
    slop: int = 2,
) -> DataFrame:
    """Measure how much of each document is benchmark text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact
    match of any window), ``item_ids`` (items with an exact match), ``contaminated`` (the covered
    fraction is at least ``1 / inverse_threshold``) and, for review, ``near_item_ids`` (items with
    only proximity matches).

    A text without words is clean. Rows with duplicate ids are each evaluated on their own text. An
    item with a null id counts towards ``n_hit`` but is not listed, and item ids are deduplicated.
    """
    index = build_index(documents)
    stats = _compute_contamination_stats(index, items, width, inverse_threshold, slop)
    return index.documents.join(stats, "document", "left").select(
        "doc_id",
        *(zeroifnull(name).cast("long").alias(name) for name in ("n_words", "n_hit")),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
        coalesce("near_item_ids", array()).alias("near_item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    width: int = WINDOW_WORDS,
    inverse_threshold: int = 20,
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` would flag, preserving all columns."""
    stats = _compute_contamination_stats(
        build_index(documents), items, width, inverse_threshold, slop=0
    )
    contaminated = stage_for_join(stats.filter("contaminated").select("document"))
    return documents.join(contaminated, row_key() == contaminated["document"], "anti")


def _tokenize() -> Column:
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = translate("text", string.ascii_uppercase + _SEPARATORS, replacements)
    return array_remove(split(normalized, " "), "")


def _hash_term(word: Column) -> Column:
    return xxhash64(word)


def _rank_terms_by_rarity(index: PositionalIndex, windows: DataFrame) -> DataFrame:
    """Return the ``term`` at each ``offset`` of each window, ranked by posting list length."""
    window_terms = windows.dropDuplicates(["window"]).select(
        "window",
        size("terms").alias("width"),
        posexplode("terms").alias("offset", "term"),
    )
    term_counts = stage(
        _filter_postings(window_terms, index.postings).groupBy("term").count()
    )
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    ranked = window_terms.join(term_counts, "term", "left").withColumn(
        "rarity", row_number().over(rarest_first)
    )
    return stage(ranked.drop("count"))


def _filter_postings(window_terms: DataFrame, postings: DataFrame) -> DataFrame:
    return postings.join(
        stage_for_join(window_terms.select("term").distinct()), "term", "semi"
    )


def _intersect_postings(
    candidates: DataFrame, window_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return the minimum ``shift`` of each candidate term found within ``slop`` of its position."""
    expected_pos = col("start") + col("offset")
    buckets = sequence(
        floor((expected_pos - slop) / _POSITION_BUCKET_SIZE),
        floor((expected_pos + slop) / _POSITION_BUCKET_SIZE),
    )
    probes = candidates.join(window_terms, "window").withColumn(
        "stretch", explode(buckets)
    )
    bucketed_postings = _filter_postings(window_terms, postings).withColumn(
        "stretch", floor(col("position") / _POSITION_BUCKET_SIZE)
    )
    shift = F.abs(col("position") - expected_pos)
    return (
        # Duplicate input rows share a key; without ``distinct`` the join would fan out.
        probes.join(bucketed_postings.distinct(), ["document", "term", "stretch"])
        .filter(shift <= slop)
        .groupBy(*_OCCURRENCE_KEY, "width", "offset")
        .agg(F.min(shift).alias("shift"))
    )


def _compute_contamination_stats(
    index: PositionalIndex,
    items: DataFrame,
    width: int,
    inverse_threshold: int,
    slop: int,
) -> DataFrame:
    """Compute contamination statistics for each ``document`` with at least one word."""
    windows = build_benchmark_windows(items, width)
    matches = stage(find_matches(index, windows, slop))
    is_exact = col("distance") == 0
    best_matches = stage(
        matches.groupBy("document", "window").agg(F.min("distance").alias("distance"))
    )
    exact_ids = collect_set(when(is_exact, col("item_id")))
    near_ids = sort_array(array_except(collect_set("item_id"), exact_ids))
    matched_items = (
        salted_join(best_matches, windows.select("window", "item_id"), "window")
        .groupBy("document")
        .agg(sort_array(exact_ids).alias("item_ids"), near_ids.alias("near_item_ids"))
    )
    return (
        index.postings.groupBy("document")
        .agg((F.max("position") + 1).alias("n_words"))
        .join(_count_covered_words(matches.filter(is_exact)), "document", "left")
        .join(matched_items, "document", "left")
        .withColumn("contaminated", col("n_hit") * inverse_threshold >= col("n_words"))
    )


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by at least one match in each document, as ``n_hit``."""
    end = col("start") + col("width")
    by_start = Window.partitionBy("document").orderBy("start", "width")
    prev_max_end = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    newly_covered = greatest(end - greatest("start", prev_max_end), lit(0))
    increments = matches.select("document", newly_covered.alias("gained"))
    return increments.groupBy("document").agg(F.sum("gained").alias("n_hit"))
