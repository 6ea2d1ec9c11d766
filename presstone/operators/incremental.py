"""Incremental loading by high-water mark: load only rows newer than an outlet's latest stored row."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from presstone import schemas
from presstone.functions.times import truncate_to_day
from presstone.operators.joins import null_safe_join
from presstone.operators.keyed import SortOrder, first_per_key
from presstone.operators.versions import (
    ARTICLE_KEY,
    current_published_at,
    version_order,
)
from presstone.sources.scratch import stage

_OUTLET_DAY_KEY = ("source", "load_date")


def compute_high_water_marks(articles: DataFrame) -> DataFrame:
    """Return each outlet's latest publication time as ``mark``, or null if it has no dated rows."""
    return articles.groupBy("source").agg(F.max("published_at").alias("mark"))


def with_published_day(sightings: DataFrame) -> DataFrame:
    """Add ``published_day``, the publication date in days since the Unix epoch, or 0 if undated.

    Spark cannot prune Parquet row groups on a timestamp without a time zone, but can on an integer.
    """
    return sightings.withColumn(
        "published_day", zeroifnull(unix_date(truncate_to_day("published_at")))
    )


def filter_after_high_water_mark(
    incoming: DataFrame, stored: DataFrame, allowed_lateness: timedelta = timedelta(0)
) -> DataFrame:
    """Keep rows published strictly after their outlet's high-water mark minus ``allowed_lateness``.

    Undated rows are dropped, unless the outlet has no mark, in which case all its rows are kept. If
    the incoming table was written using ``with_published_day``, an initial scan of its outlets and
    timestamps finds the earliest day with a matching row. Predicate pushdown then skips all older
    Parquet row groups, so a daily run never reads their text, regardless of the number of outlets
    or how long some have been inactive.
    """
    if allowed_lateness < timedelta(0):
        raise ValueError("The allowance for late articles cannot be negative.")
    marks = stage(
        compute_high_water_marks(stored).withColumn(
            "mark", col("mark") - lit(allowed_lateness)
        )
    )
    filtered = null_safe_join(incoming, marks, ["source"], "left").filter(
        _passes_high_water_mark()
    )
    if "published_day" in incoming.columns:
        # published_day is null in files that were written externally and imported into the table.
        day = col("published_day")
        earliest_row = filtered.filter(day.isNotNull()).select(day).orderBy(day).head()
        filtered = filtered.filter(
            day.isNull() | (day >= (earliest_row[0] if earliest_row else None))
        )
    return filtered.select(*incoming.columns)


def compute_daily_high_water_marks(
    sightings: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Compute each outlet's high-water mark before each daily load, assuming loads run in order.

    The loads do not need to be simulated sequentially. An outlet's mark is initialized on the first
    day on which some article has only dated sightings. After that, each day's latest sighting
    either advances the mark or leaves it unchanged, so the mark is a running maximum. The windows
    process one row per outlet and day.
    """
    daily_maxima = (
        _with_load_date(sightings)
        .groupBy(*_OUTLET_DAY_KEY, "link")
        .agg(current_published_at(), F.max("published_at").alias("newest"))
        .groupBy(*_OUTLET_DAY_KEY)
        .agg(
            F.max("published_at").alias("newest_winner"),
            F.max("newest").alias("newest"),
        )
    )
    initial_marks = compute_high_water_marks(
        sightings.limit(0) if stored is None else stored
    )
    prior_days_window = (
        Window.partitionBy("source")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_mark = isnotnull("mark") | (count("newest_winner").over(prior_days_window) > 0)
    candidate_mark = when(has_mark, col("newest")).otherwise(col("newest_winner"))
    return (
        null_safe_join(daily_maxima, initial_marks, ["source"], "left")
        .withColumn("reached", candidate_mark)
        .select(
            *_OUTLET_DAY_KEY,
            greatest("mark", F.max("reached").over(prior_days_window)).alias("mark")
        )
    )


def with_daily_high_water_marks(
    sightings: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Add each sighting's ``load_date``, that load's high-water ``mark``, and a ``passes`` flag."""
    marks = stage(compute_daily_high_water_marks(sightings, stored))
    with_marks = null_safe_join(_with_load_date(sightings), marks, _OUTLET_DAY_KEY)
    return with_marks.withColumn("passes", _passes_high_water_mark())


def daily_load_order(sightings: DataFrame) -> SortOrder:
    """Return the sort order for deduplicating sightings that pass the mark, latest load first."""
    return [-unix_date("load_date"), *version_order(sightings)]


def get_daily_upsert_rows(
    sightings: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return the final rows that one load per ``loaded_at`` day would upsert into ``stored``."""
    accepted = with_daily_high_water_marks(sightings, stored).filter("passes")
    candidates = accepted.select(*schemas.ARTICLES.names, "load_date")
    return first_per_key(candidates, ARTICLE_KEY, daily_load_order(sightings)).drop(
        "load_date"
    )


def replay_daily_loads(sightings: DataFrame) -> DataFrame:
    """Simulate daily loads into an empty table and return load metrics per outlet and day."""
    per_article = (
        with_daily_high_water_marks(sightings)
        .groupBy(*_OUTLET_DAY_KEY, "mark", "link")
        .agg(count("*").alias("offered"), count_if("passes").alias("candidates"))
    )
    is_loaded = col("candidates") > 0
    first_load_date = F.min(when(is_loaded, col("load_date"))).over(
        Window.partitionBy(*ARTICLE_KEY)
    )
    cumulative_window = Window.partitionBy("source").orderBy("load_date")
    return (
        per_article.withColumn("is_new", col("load_date") == first_load_date)
        .groupBy(*_OUTLET_DAY_KEY, "mark")
        .agg(
            F.sum("offered").alias("offered"),
            F.sum(col("offered") - col("candidates")).alias("dropped"),
            count_if("is_new").alias("inserted"),
            count_if(is_loaded & ~col("is_new")).alias("replaced"),
        )
        .withColumn("bronze_rows", F.sum("inserted").over(cumulative_window))
    )


def classify_merge_actions(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Classify the upsert ``action`` for each key as replaced, inserted or kept."""
    tagged_keys = stored.select(*keys, lit(False).alias("in_batch")).unionByName(
        batch.select(*keys, lit(True).alias("in_batch"))
    )
    action = (
        when(bool_and("in_batch"), "inserted")
        .when(bool_or("in_batch"), "replaced")
        .otherwise("kept")
    )
    return tagged_keys.groupBy(*keys).agg(action.alias("action"))


def _with_load_date(sightings: DataFrame) -> DataFrame:
    return sightings.withColumn("load_date", truncate_to_day("loaded_at"))


def _passes_high_water_mark() -> Column:
    return isnull("mark") | (col("published_at") > col("mark"))
