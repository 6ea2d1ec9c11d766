"""DuckDB reference SQL for the queries in ``quality``."""

from presstone.outlets import OUTLETS
from presstone.queries.layers_sql import LAYERS, OUTLET_LIST
from presstone.queries.scenario import HISTORY_CLOCK

_STATUS = "CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'fail' END"

_CALENDAR_CTES = f"""
days AS (
    SELECT unnest(generate_series(min(loaded_at)::DATE, max(loaded_at)::DATE, INTERVAL 1 DAY))::DATE
        AS load_date
    FROM raw_articles
),
calendar AS (SELECT unnest([{OUTLET_LIST}]) AS source, load_date FROM days)"""

# Violation query for each check type. Each expects a table ``t`` with a single column ``v``.
_VIOLATION_QUERIES = {
    "not_null": "SELECT v FROM t WHERE v IS NULL",
    "unique": "SELECT v FROM t WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1",
    "accepted_values": f"SELECT DISTINCT v FROM t WHERE v NOT IN ({OUTLET_LIST})",
    "is_between": "SELECT v FROM t WHERE v < -1 OR v > 1",
    "is_positive": "SELECT v FROM t WHERE v <= 0",
    "relationships": "SELECT v FROM t ANTI JOIN silver ON v = link WHERE v IS NOT NULL",
}


def _build_failure_count_queries(
    table: str, from_clause: str | None = None, **columns_by_check: str
) -> list[str]:
    return [
        f"""SELECT '{table}', '{column}', '{check}', count(*)
            FROM (WITH t AS (SELECT {column} AS v FROM {from_clause or table}) {_VIOLATION_QUERIES[check]})"""
        for check, columns in columns_by_check.items()
        for column in columns.split()
    ]


def _build_report_query(*query_groups: list[str]) -> str:
    counts_sql = " UNION ALL ".join(
        query for queries in query_groups for query in queries
    )
    return f"""
    WITH {LAYERS}
    SELECT *, if(failures = 0, 'pass', 'fail') AS status
    FROM ({counts_sql}) AS counts(table_name, column_name, check_name, failures)"""


def _build_union_query(column: str, *tables: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, {column} FROM {t}" for t in tables
    )


_REQUIRED_COLUMNS = "link headline source published_at"

SOURCE_FRESHNESS = f"""
WITH newest AS (
    SELECT source, max(published_at) AS newest_published_at
    FROM (SELECT unnest([{OUTLET_LIST}]) AS source) LEFT JOIN raw_articles USING (source)
    GROUP BY ALL
)
SELECT *,
       (epoch_us(TIMESTAMP '{HISTORY_CLOCK}') - epoch_us(newest_published_at)) / 3.6e9 AS age_hours,
       {_STATUS} AS status
FROM newest"""

FRESHNESS_HISTORY = f"""
WITH {_CALENDAR_CTES},
newest AS (
    SELECT c.source, load_date, max(published_at) AS newest_published_at
    FROM calendar c LEFT JOIN raw_articles r ON r.source = c.source AND loaded_at < load_date + 1
    GROUP BY ALL
)
SELECT *,
       (epoch_us((load_date + 1)::TIMESTAMP) - epoch_us(newest_published_at)) / 3.6e9 AS age_hours,
       {_STATUS} AS status
FROM newest"""

QUALITY_REPORT_SILVER = _build_report_query(
    *(
        _build_failure_count_queries(
            f"bronze_{s}",
            f"silver WHERE source = '{s}'",
            not_null=_REQUIRED_COLUMNS,
            unique="link",
        )
        for s in OUTLETS
    ),
    _build_failure_count_queries(
        "silver", not_null=_REQUIRED_COLUMNS, unique="link", accepted_values="source"
    ),
)

QUALITY_REPORT_GOLD = _build_report_query(
    _build_failure_count_queries(
        "gold_articles",
        not_null=f"{_REQUIRED_COLUMNS} sentiment_score",
        unique="link",
        accepted_values="source",
        is_between="sentiment_score",
        relationships="link",
    ),
    _build_failure_count_queries(
        "gold_daily",
        not_null="source article_date avg_sentiment_score total_articles",
        accepted_values="source",
        is_between="avg_sentiment_score",
        is_positive="total_articles",
    ),
    _build_failure_count_queries(
        "gold_total",
        not_null="source avg_sentiment_score total_articles",
        unique="source",
        accepted_values="source",
        is_between="avg_sentiment_score",
        is_positive="total_articles",
    ),
)

QUALITY_REPORT = f"({QUALITY_REPORT_SILVER}) UNION ALL ({QUALITY_REPORT_GOLD})"

CHECK_NOT_NULL = f"WITH {LAYERS} " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, source, link, headline, published_at
        FROM silver WHERE {column} IS NULL""" for column in _REQUIRED_COLUMNS.split()
)

CHECK_UNIQUE = f"""
WITH {LAYERS}, scores AS (FROM article_scores)
SELECT *, count(*) AS occurrences FROM ({_build_union_query("link", "silver", "scores", "gold_articles")})
WHERE link IS NOT NULL GROUP BY table_name, link HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES = f"""
WITH {LAYERS}
SELECT *, count(*) AS occurrences
FROM ({_build_union_query("source", "silver", "gold_articles", "gold_daily", "gold_total")})
WHERE source NOT IN ({OUTLET_LIST}) GROUP BY table_name, source"""

CHECK_RELATIONSHIPS = f"""
WITH {LAYERS}, scores AS (FROM article_scores)
SELECT *, count(*) AS occurrences
FROM ({_build_union_query("link", "scores", "gold_articles")}) ANTI JOIN silver USING (link)
WHERE link IS NOT NULL GROUP BY table_name, link"""

CHECK_BETWEEN = f"""
WITH {LAYERS},
numbers AS (
    SELECT 'gold_articles' AS table_name, source, link, published_at::DATE AS article_date,
           sentiment_score AS score
    FROM gold_articles
    UNION ALL SELECT 'gold_daily', source, NULL, article_date, avg_sentiment_score FROM gold_daily
    UNION ALL SELECT 'gold_total', source, NULL, NULL, avg_sentiment_score FROM gold_total
)
SELECT * FROM numbers WHERE abs(score) > 1"""

CHECK_POSITIVE = f"""
WITH {_CALENDAR_CTES}
SELECT *, 0::BIGINT AS rows_loaded
FROM calendar c ANTI JOIN raw_articles r ON r.source = c.source AND loaded_at::DATE = load_date"""
