"""Select articles to score, parse model replies, and validate and deduplicate scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from presstone import schemas
from presstone.functions.scores import (
    build_prompt,
    clamp_score,
    extract_excerpt,
    in_range,
    parse_score,
)
from presstone.functions.times import truncate_to_day
from presstone.operators.joins import salted_join
from presstone.operators.keyed import first_per_key
from presstone.operators.versions import latest_per_link, text_order
from presstone.sources.scratch import stage

REPLY_ORDER = ("replied_at", "reply_id")


def unscored_articles(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Return articles whose link has no row in ``scores``. Null or invalid scores still count."""
    scored_links = scores.select("link").distinct()
    return articles.join(scored_links, "link", "left_anti").select(*articles.columns)


def unscored_sightings(raw_articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Apply ``unscored_articles`` to rows with large text columns and duplicate links.

    Pending links are computed from the keys alone. When there are few, this step shuffles no text
    and passes only the pending text downstream. Rows with a null link are retained.
    """
    join_key = struct("link").alias("_link")
    pending = stage(
        unscored_articles(raw_articles.select("link").distinct(), scores)
    ).select(join_key)
    return salted_join(
        raw_articles.select("*", join_key), pending, "_link", "left_semi"
    ).drop("_link")


def filter_new_links(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Apply ``unscored_articles`` to a batch with one row per link and a much larger history.

    The history is first filtered to the batch's links, which needs no shuffle for a small batch.
    """
    return unscored_articles(
        batch, salted_join(history, batch.select("link"), "link", "left_semi")
    )


def to_excerpts(articles: DataFrame) -> DataFrame:
    """Drop articles with a null link and truncate each body to the excerpt used for scoring.

    Truncation preserves the sort order of bodies, so it is safe to apply before deduplication.
    """
    return articles.filter(isnotnull("link")).withColumn(
        "body", extract_excerpt(col("body"))
    )


def build_link_prompts(articles: DataFrame) -> DataFrame:
    """Build one ``prompt`` per link from its current version. Accepts raw or silver rows."""
    excerpts = to_excerpts(articles.select(*schemas.ARTICLES.names))
    return latest_per_link(excerpts).select("link", _prompt_column())


def build_first_sighting_prompts(raw_articles: DataFrame) -> DataFrame:
    """Build a ``prompt`` from each link's earliest record, using its load time as ``scored_at``."""
    excerpts = to_excerpts(
        raw_articles.select("link", "loaded_at", "source", "headline", "body")
    )
    earliest = first_per_key(
        excerpts, ["link"], ["loaded_at", "source", *text_order(excerpts)]
    )
    return earliest.select(
        "link", _prompt_column(), col("loaded_at").alias("scored_at")
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add each reply's ``outcome`` (error, unparsable, clamped or ok) and ``sentiment_score``."""
    raw_score = col("number")
    outcome = (
        when(isnotnull("error"), "error")
        .when(raw_score.isNull(), "unparsable")
        .when(in_range(raw_score), "ok")
        .otherwise("clamped")
    )
    return (
        replies.withColumn("number", when(isnull("error"), parse_score(col("reply"))))
        .withColumns({"outcome": outcome, "sentiment_score": clamp_score(raw_score)})
        .drop("number")
    )


def replies_until_scored(links: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each link's parsed replies up to and including its first successful one.

    This replays repeated scoring runs, each consuming a pending link's next recorded reply. A link
    that never succeeds consumes all of its replies. The result is computed in a single pass,
    regardless of the number of retries.
    """
    parsed_replies = parse_replies(replies)
    sort_key = struct(*REPLY_ORDER)
    successes = parsed_replies.filter(isnotnull("sentiment_score"))
    first_success = successes.groupBy("link").agg(F.min(sort_key).alias("success"))
    cutoffs = links.select("link").join(first_success, "link", "left")
    is_consumed = isnull("success") | (sort_key <= col("success"))
    return (
        salted_join(parsed_replies, cutoffs, "link").filter(is_consumed).drop("success")
    )


def attempts_per_link(links: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each link's number of ``attempts``, status (scored or pending) and score."""
    attempt_stats = attempts.groupBy("link").agg(
        count("*").alias("attempts"), F.max("sentiment_score").alias("sentiment_score")
    )
    status = when(isnull("sentiment_score"), "pending").otherwise("scored")
    return links.join(attempt_stats, "link", "left").select(
        "link",
        zeroifnull("attempts").alias("attempts"),
        status.alias("status"),
        "sentiment_score",
    )


def first_scores(scores: DataFrame) -> DataFrame:
    """Return the earliest non-null score per link, breaking ties by the lowest score."""
    non_null_scores = scores.filter(isnotnull("link") & isnotnull("sentiment_score"))
    return first_per_key(non_null_scores, ["link"], ["scored_at", "sentiment_score"])


def valid_scores(scores: DataFrame) -> DataFrame:
    """Return the earliest in-range score per link."""
    return first_scores(scores.filter(in_range(col("sentiment_score"))))


def removed_scores(scores: DataFrame, retained: DataFrame) -> DataFrame:
    """Return ``scores`` minus ``retained`` with a reason, counting identical rows in ``copies``."""
    signed_counts = scores.withColumn("copies", lit(1)).unionByName(
        retained.withColumn("copies", lit(-1))
    )
    reason = (
        when(isnull("link"), "null_link")
        .when(isnull("sentiment_score"), "null_score")
        .when(in_range(col("sentiment_score")), "repeated")
        .otherwise("out_of_range")
    )
    return (
        signed_counts.groupBy(*schemas.SCORES.names)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
        .withColumn("reason", reason)
    )


def model_failures_daily(replies: DataFrame) -> DataFrame:
    """Count total, failed, clamped and repeated model calls per day, and add the failure rate."""
    outcomes = {"errors": "error", "unparsable": "unparsable", "clamped": "clamped"}
    daily_link_counts = (
        parse_replies(replies)
        .groupBy("link", truncate_to_day("replied_at").alias("reply_date"))
        .agg(
            count("*").alias("calls"),
            *(
                count_if(col("outcome") == outcome).alias(name)
                for name, outcome in outcomes.items()
            ),
        )
    )
    is_first_day = col("reply_date") == F.min("reply_date").over(
        Window.partitionBy("link")
    )
    repeat_calls = when(isnull("link"), 0).otherwise(
        col("calls") - is_first_day.cast("int")
    )
    return (
        daily_link_counts.withColumn("repeat_calls", repeat_calls)
        .groupBy("reply_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("calls", *outcomes, "repeat_calls"))
        )
        .withColumn("failure_rate", (col("errors") + col("unparsable")) / col("calls"))
    )


def _prompt_column() -> Column:
    return build_prompt(col("headline"), col("body")).alias("prompt")
