"""Prompt construction and score parsing for the tone model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, substring, when

MIN_SCORE = -1.0
MAX_SCORE = 1.0

# A tone score is based on the headline and this many leading code points of the body.
EXCERPT_LENGTH = 500

INSTRUCTION = (
    "Rate the tone of the political news article below, judging by its headline and opening. "
    "Use a scale from -1 (strongly critical) through 0 (neutral or factual) to 1 (strongly "
    "favourable). Answer with that one decimal number and no other text."
)

# Spark's cast is too lenient: it also accepts 'nan', 'inf', '0.5f' and hexadecimal numbers.
_BARE_NUMBER = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def extract_excerpt(body: Column) -> Column:
    """Return the prefix of the body that is sent to the tone model."""
    return substring(body, 1, EXCERPT_LENGTH)


def build_prompt(headline: Column, body: Column) -> Column:
    """Build the prompt that follows ``INSTRUCTION`` in a request, rendering nulls as "None"."""
    placeholder = lit("None")
    return concat(
        lit("Headline: "),
        coalesce(headline, placeholder),
        lit("\n\nBody: "),
        coalesce(extract_excerpt(body), placeholder),
    )


def parse_score(reply: Column) -> Column:
    """Parse a reply consisting of a single finite decimal number; return null for anything else."""
    score = regexp_extract(reply, _BARE_NUMBER, 1).try_cast("double")
    return when(F.abs(score) < float("inf"), score)


def in_range(score: Column) -> Column:
    """Check whether a score is between ``MIN_SCORE`` and ``MAX_SCORE``, inclusive."""
    return score.between(MIN_SCORE, MAX_SCORE)


def clamp_score(score: Column) -> Column:
    """Clamp a score to the valid range. Unlike ``least``, this preserves nulls."""
    return (
        when(score < MIN_SCORE, MIN_SCORE)
        .when(score > MAX_SCORE, MAX_SCORE)
        .otherwise(score)
    )
