"""Scorers that need no external service and run entirely in the JVM."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from presstone.functions.text import words
from presstone.operators.joins import salted_join
from presstone.operators.keyed import first_per_key
from presstone.operators.scoring import REPLY_ORDER
from presstone.scorers.base import Scorer


@dataclass(frozen=True)
class WordListScorer(Scorer):
    """Scores prompts using a sentiment lexicon with ``word`` and ``weight`` columns.

    The score is ``sum(weight) / sum(abs(weight))`` over a prompt's words, or 0 if none match. It
    is a cheap approximation of a model; use ``scorer_agreement`` to compare the two.
    """

    tone_words: DataFrame

    def ask(self, prompts: DataFrame) -> DataFrame:
        group_cols = [column for column in prompts.columns if column != "prompt"]
        score = try_divide(F.sum("weight"), F.sum(F.abs(col("weight").cast("double"))))
        tokens = prompts.select(
            *group_cols, explode_outer(words(col("prompt"))).alias("word")
        )
        return (
            salted_join(
                tokens, self.tone_words.select("word", "weight"), "word", "left"
            )
            .groupBy(*group_cols)
            .agg(zeroifnull(score).cast("string").alias("reply"))
            .withColumn("error", lit(None).cast("string"))
        )


@dataclass(frozen=True)
class RecordedReplies(Scorer):
    """Looks up replies in a log of model calls, such as the output of a batch service.

    Uses the earliest reply for each link. Links with no recorded reply get an error.
    """

    replies: DataFrame

    def ask(self, prompts: DataFrame) -> DataFrame:
        earliest_replies = first_per_key(self.replies, ["link"], REPLY_ORDER)
        error = when(isnull("reply_id"), "no reply recorded").otherwise(col("error"))
        joined_df = prompts.drop("prompt").join(earliest_replies, "link", "left")
        return joined_df.withColumn("error", error).drop(*REPLY_ORDER)
