"""Queries that score articles and audit the stored scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from presstone.operators import score_audits, scoring
from presstone.operators.joins import salted_join
from presstone.operators.versions import current_articles
from presstone.plans import score
from presstone.queries.scenario import (
    RUN_CLOCK,
    read_history,
    read_sightings,
    warehouse_with_history,
)
from presstone.scorers import (
    FunctionScorer,
    HostedModel,
    RecordedReplies,
    WordListScorer,
)
from presstone.sources.inputs import InputTables
from presstone.sources.warehouse import Warehouse


def unscored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each unscored article."""
    raw_articles, scores = read_history(spark, data_dir)
    return current_articles(scoring.unscored_sightings(raw_articles, scores))


def build_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentiment model prompt for each unscored link."""
    raw_articles, scores = read_history(spark, data_dir)
    return scoring.build_link_prompts(
        scoring.unscored_sightings(scoring.to_excerpts(raw_articles), scores)
    )


def parse_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each recorded model reply into an outcome and a score."""
    parsed_replies = scoring.parse_replies(
        InputTables(spark, data_dir).read("model_replies")
    )
    return parsed_replies.select("reply_id", "link", "outcome", "sentiment_score")


def score_articles(
    spark: SparkSession, data_dir: str, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Score all articles from scratch with the word-list scorer and return the score table."""
    warehouse = Warehouse.temporary(spark)
    scorer = WordListScorer(InputTables(spark, data_dir).read("tone_words"))
    score.score_incremental(warehouse, read_sightings(spark, data_dir), scorer, clock)
    return warehouse.scores.read()


def score_incremental(
    spark: SparkSession, data_dir: str, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Run incremental scoring with the recorded model replies and return the new scores."""
    warehouse = warehouse_with_history(spark, data_dir)
    scorer = RecordedReplies(InputTables(spark, data_dir).read("model_replies"))
    return score.score_incremental(
        warehouse, warehouse.raw.read(), scorer, clock
    ).scores


def score_with_hosted_model(
    spark: SparkSession, data_dir: str, model: HostedModel, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Call a hosted model for each unscored link and return the outcomes and scores.

    Makes up to four concurrent calls per core.
    """
    warehouse = warehouse_with_history(spark, data_dir)
    scorer = FunctionScorer(model, threads=4)
    run = score.score_incremental(warehouse, warehouse.raw.read(), scorer, clock)
    return run.attempts.drop("reply")


def score_retry_rounds(
    spark: SparkSession, data_dir: str, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Count attempts per unscored link until it is scored or its recorded replies are exhausted."""
    warehouse = warehouse_with_history(spark, data_dir)
    replies = InputTables(spark, data_dir).read("model_replies")
    return score.score_from_reply_log(warehouse, warehouse.raw.read(), replies, clock)


def compact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one valid score per link, reporting the number of rows removed for each."""
    return score.compact_scores(warehouse_with_history(spark, data_dir))


def stale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that were revised after they were scored."""
    return score_audits.stale_scores(*read_history(spark, data_dir))


def rescore_stale_articles(
    spark: SparkSession, data_dir: str, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Rescore revised articles with the word-list scorer and return the updated score table.

    ``rows_replaced`` is the number of existing rows a new score replaced, or 0 for unchanged rows.
    """
    warehouse = warehouse_with_history(spark, data_dir)
    previous_scores = warehouse.scores.read()
    scorer = WordListScorer(InputTables(spark, data_dir).read("tone_words"))
    rescored = score.rescore_stale_articles(warehouse, scorer, clock).scores
    counts = previous_scores.groupBy("link").agg(count("*").alias("rows_replaced"))
    replaced_counts = counts.join(rescored.select("link"), "link")
    return salted_join(warehouse.scores.read(), replaced_counts, "link", "left").fillna(
        0, "rows_replaced"
    )


def scoring_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of articles scored and the median scoring latency per outlet and day."""
    return score_audits.scoring_coverage_daily(*read_history(spark, data_dir))


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between word-list scores and stored model scores per outlet."""
    raw_articles, scores = read_history(spark, data_dir)
    scorer = WordListScorer(InputTables(spark, data_dir).read("tone_words"))
    word_list_scores = scoring.parse_replies(
        scorer.ask(scoring.build_link_prompts(raw_articles))
    )
    return score_audits.scorer_agreement(
        raw_articles, word_list_scores, scoring.valid_scores(scores)
    )


def score_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the variation in repeated model scores for the same link, per outlet."""
    return score_audits.score_repeatability(*read_history(spark, data_dir))


def link_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that are counted and scored more than once under variants of the same URL."""
    return score_audits.link_variants(*read_history(spark, data_dir))


def model_failures_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model errors, unparsable replies, clamped scores and repeat calls per day."""
    return scoring.model_failures_daily(
        InputTables(spark, data_dir).read("model_replies")
    )
