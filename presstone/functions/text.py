"""Unicode-aware column expressions for plain text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    transform,
    unhex,
)


def is_blank(text: Column) -> Column:
    """Check whether text is empty or whitespace-only. Null is not considered blank."""
    return text.isNotNull() & ~text.rlike(r"(?U)\S")


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def digest(text: Column) -> Column:
    """Return the SHA-256 digest of the full text, for use in equality comparisons."""
    return unhex(sha2(text, 256))


def words(text: Column) -> Column:
    """Tokenize text into lowercase letter sequences, preserving order and duplicates.

    Tokenization happens first because lowercasing can introduce combining marks, which would
    split a word in two.
    """
    return transform(
        regexp_extract_all(text, lit(r"\p{L}+"), 0), lambda token: lower(token)
    )


def terms(text: Column) -> Column:
    """Return the distinct words in the text."""
    return array_distinct(words(text))
