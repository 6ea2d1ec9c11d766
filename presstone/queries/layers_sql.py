"""DuckDB CTEs for the warehouse layers, shared by the other SQL queries."""

from presstone.outlets import OUTLETS

OUTLET_LIST = ", ".join(f"'{source}'" for source in OUTLETS)

VERSION_ORDER = "published_at DESC NULLS FIRST, headline NULLS LAST, body NULLS LAST"
IS_CURRENT = (
    f"row_number() OVER (PARTITION BY source, link ORDER BY {VERSION_ORDER}) = 1"
)

ARTICLE_COLUMNS = "headline, link, body, published_at, source"

# Unicode whitespace in DuckDB regex syntax.
WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"

LAYERS = f"""
silver AS (SELECT {ARTICLE_COLUMNS} FROM raw_articles QUALIFY {IS_CURRENT}),
gold_articles AS (
    SELECT link, headline, body, source, published_at, sentiment_score, scored_at
    FROM silver JOIN article_scores USING (link)
),
gold_daily AS (
    SELECT source, published_at::DATE AS article_date,
           avg(sentiment_score) AS avg_sentiment_score, count(*) AS total_articles
    FROM gold_articles GROUP BY ALL
),
gold_total AS (
    SELECT source, avg(sentiment_score) AS avg_sentiment_score, count(*) AS total_articles
    FROM gold_articles GROUP BY ALL
),
valid_scores AS (
    SELECT link, sentiment_score, scored_at FROM article_scores
    WHERE link IS NOT NULL AND sentiment_score BETWEEN -1 AND 1
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY scored_at, sentiment_score) = 1
)"""

# One load per day, each starting from the previous high-water mark. Requires WITH RECURSIVE.
DAILY_LOADS = f"""
offers AS (
    SELECT *, loaded_at::DATE AS load_date,
           dense_rank() OVER (PARTITION BY source ORDER BY loaded_at::DATE) AS load_number,
           row_number() OVER (PARTITION BY source, link, loaded_at::DATE ORDER BY {VERSION_ORDER})
               AS place
    FROM raw_articles
),
loads AS (
    SELECT source, load_number, max(published_at) AS newest,
           max(published_at) FILTER (place = 1) AS newest_winner
    FROM offers GROUP BY ALL
),
marks AS (
    SELECT DISTINCT source, 1::BIGINT AS load_number, NULL::TIMESTAMP AS mark FROM raw_articles
    UNION ALL
    SELECT source, load_number + 1, if(mark IS NULL, newest_winner, greatest(mark, newest))
    FROM marks JOIN loads USING (source, load_number)
),
judged_offers AS (
    SELECT *, coalesce(mark IS NULL OR published_at > mark, false) AS is_candidate
    FROM offers JOIN marks USING (source, load_number)
),
daily_bronze AS (
    SELECT {ARTICLE_COLUMNS} FROM judged_offers WHERE is_candidate
    QUALIFY row_number() OVER (
        PARTITION BY source, link ORDER BY load_date DESC, {VERSION_ORDER}) = 1
)"""
