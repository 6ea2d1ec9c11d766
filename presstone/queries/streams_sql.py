"""DuckDB reference SQL for the final output of the queries in ``streams``."""

from presstone.queries.layers_sql import (
    ARTICLE_COLUMNS,
    DAILY_LOADS,
    IS_CURRENT,
    LAYERS,
    OUTLET_LIST,
    WHITE_SPACE,
)
from presstone.queries.scenario import HISTORY_CLOCK
from presstone.queries.scores_sql import PROMPT, WORD_LIST_SCORES

LOAD_INCREMENTAL_STREAM = f"WITH RECURSIVE {DAILY_LOADS} SELECT * FROM daily_bronze"

LATEST_ARTICLES_STREAM = f"""
SELECT {ARTICLE_COLUMNS}, count(*) OVER article AS sightings,
       min(loaded_at) OVER article AS first_seen, max(loaded_at) OVER article AS last_seen
FROM raw_articles WINDOW article AS (PARTITION BY source, link) QUALIFY {IS_CURRENT}"""

SCORE_ARTICLES_STREAM = f"""
WITH prompts AS (
    SELECT link, {PROMPT} AS prompt, loaded_at AS first_seen
    FROM raw_articles ANTI JOIN article_scores USING (link) WHERE link IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY link ORDER BY loaded_at, source, headline NULLS LAST, body NULLS LAST) = 1
), {WORD_LIST_SCORES}
SELECT link, sentiment_score, first_seen FROM prompts JOIN word_list_scores USING (link)"""

SCORES_IN_TIME_STREAM = """
WITH seen AS (
    SELECT source, link, min(loaded_at) AS first_seen FROM raw_articles
    WHERE link IS NOT NULL GROUP BY ALL
)
SELECT a.*, scored_at, sentiment_score, scored_at IS NOT NULL AS in_time
FROM seen a LEFT JOIN article_scores b
  ON a.link = b.link AND sentiment_score IS NOT NULL
 AND scored_at BETWEEN first_seen AND first_seen + INTERVAL 48 HOUR
QUALIFY row_number() OVER (PARTITION BY source, a.link ORDER BY scored_at, sentiment_score) = 1"""

SENTIMENT_DAILY_STREAM = f"WITH {LAYERS} SELECT * FROM gold_daily"

FEED_OUTAGES_STREAM = f"""
WITH silences AS (
    SELECT source, loaded_at AS silent_from,
           lead(loaded_at) OVER (PARTITION BY source ORDER BY loaded_at) AS resumed_at,
           (epoch_us(coalesce(resumed_at, TIMESTAMP '{HISTORY_CLOCK}')) - epoch_us(loaded_at))
               / 3.6e9 AS silent_hours
    FROM (SELECT DISTINCT source, loaded_at FROM raw_articles)
)
SELECT *, if(silent_hours > 48, 'fail', 'warn') AS status FROM silences WHERE silent_hours > 24"""

QUALITY_MONITOR_STREAM = f"""
SELECT source, loaded_at::DATE AS load_date, count(*) AS row_count,
       count(*) - count(link) AS null_links, count(*) - count(headline) AS null_headlines,
       count(*) - count(published_at) AS undated,
       count(*) FILTER (regexp_full_match(body, '{WHITE_SPACE}*')) AS blank_bodies,
       count(*) FILTER (published_at > loaded_at) AS future_dated,
       source IN ({OUTLET_LIST}) AS known_source
FROM raw_articles GROUP BY ALL"""
