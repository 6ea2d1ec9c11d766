"""Small synthetic corpora for tests."""

import random

from presstone.llm.corpus import SCHEMAS
from presstone.sources.literals import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "count",
    "score",
    "threshold",
    "rejected",
    "document",
    "term",
    "position",
    "unit",
    "stratum",
    "copies",
    "size",
    "digest",
    "label",
    "part",
    "shard",
    "node",
    "weight",
    "vector",
)

# Null, empty, tokenless and very long texts, duplicate rows, and duplicate or null IDs.
EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", ""),
    (9003, " \t\n", "en", "a"),
    (9004, "!!! ???", None, "a"),
    (9005, "twice the very same row", "en", "a"),
    (9005, "twice the very same row", "en", "a"),
    (9005, "another text under that id", "en", None),
    (None, "a text that has no id", "en", "b"),
    (None, "Ünïcödé 漢字 \U0001f600 with a \x00 in it", "xx", "b"),
    (9006, " ".join(f"long{n % 4999}" for n in range(60_000)), "en", "b"),
]


def generate_text(seed, num_words, vocabulary=2_000):
    """Generate random text with a heavily skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def table(spark, name, rows, partitions=3):
    return create_literal_df(spark, rows, SCHEMAS[name]).repartition(partitions)


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from (ID, text) tuples with optional language and source."""
    full_rows = [
        (*row, *(None, None, "en", "a")[len(row) :], len(row[1] or "")) for row in rows
    ]
    return table(spark, "documents", full_rows, partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
