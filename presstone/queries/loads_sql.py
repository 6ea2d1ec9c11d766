"""DuckDB reference SQL for the queries in ``loads``."""

from presstone.queries.layers_sql import (
    ARTICLE_COLUMNS,
    DAILY_LOADS,
    IS_CURRENT,
    LAYERS,
)
from presstone.queries.scenario import CUTOFF

_STORED_CTES = f"""
stored AS (
    SELECT {ARTICLE_COLUMNS} FROM raw_articles WHERE loaded_at < '{CUTOFF}' QUALIFY {IS_CURRENT}
),
stored_marks AS (SELECT source, max(published_at) AS mark FROM stored GROUP BY ALL)"""

_KEY_JOIN_CONDITION = "a.source = b.source AND a.link IS NOT DISTINCT FROM b.link"


def _bronze_after_load(lookback_hours: int) -> str:
    return f"""(
    WITH batch AS (
        SELECT {ARTICLE_COLUMNS} FROM raw_articles LEFT JOIN stored_marks USING (source)
        WHERE mark IS NULL OR published_at > mark - INTERVAL {lookback_hours} HOUR
        QUALIFY {IS_CURRENT})
    SELECT * FROM batch UNION ALL SELECT * FROM stored a ANTI JOIN batch b ON {_KEY_JOIN_CONDITION})"""


APPEND_ARTICLES = f"""
SELECT source, count(*) FILTER (loaded_at < '{CUTOFF}') AS rows_first,
       count(*) FILTER (loaded_at >= '{CUTOFF}') AS rows_appended, count(*) AS rows_stored
FROM raw_articles GROUP BY ALL"""

BUILD_SILVER = f"WITH {LAYERS} SELECT * FROM silver"

HIGH_WATER_MARKS = f"""
WITH {LAYERS} SELECT source, max(published_at) AS mark FROM silver GROUP BY ALL"""

LATEST_PER_LINK = f"""
WITH {LAYERS}
SELECT * FROM silver
QUALIFY row_number() OVER (PARTITION BY link ORDER BY published_at DESC NULLS FIRST, source) = 1"""

AFTER_HIGH_WATER_MARK = f"""
WITH {_STORED_CTES}
SELECT {ARTICLE_COLUMNS}, loaded_at FROM raw_articles LEFT JOIN stored_marks USING (source)
WHERE mark IS NULL OR published_at > mark"""

LOAD_INCREMENTAL = f"WITH {_STORED_CTES} SELECT * FROM {_bronze_after_load(0)}"

LOAD_WITH_LOOKBACK = f"""
WITH {_STORED_CTES}
SELECT a.*, b.source IS NULL AS recovered
FROM {_bronze_after_load(72)} a LEFT JOIN {_bronze_after_load(0)} b ON {_KEY_JOIN_CONDITION}"""

UPSERT_BY_KEY = f"""
WITH {_STORED_CTES},
batch AS (
    SELECT {ARTICLE_COLUMNS} FROM raw_articles WHERE loaded_at >= '{CUTOFF}' QUALIFY {IS_CURRENT}
)
SELECT a.*, if(b.source IS NULL, 'inserted', 'replaced') AS action
FROM batch a LEFT JOIN stored b ON {_KEY_JOIN_CONDITION}
UNION ALL SELECT *, 'kept' FROM stored a ANTI JOIN batch b ON {_KEY_JOIN_CONDITION}"""

REPLAY_DAILY_LOADS = f"""
WITH RECURSIVE {DAILY_LOADS},
winners AS (
    SELECT source, load_date,
           row_number() OVER (PARTITION BY source, link ORDER BY load_date) = 1 AS is_new
    FROM (SELECT DISTINCT source, link, load_date FROM judged_offers WHERE is_candidate)
),
written AS (
    SELECT source, load_date, count(*) FILTER (is_new) AS new_keys,
           count(*) FILTER (NOT is_new) AS known_keys
    FROM winners GROUP BY ALL
),
days AS (
    SELECT source, load_date, mark, count(*) AS offered,
           count(*) FILTER (NOT is_candidate) AS dropped
    FROM judged_offers GROUP BY ALL
)
SELECT days.*, coalesce(new_keys, 0) AS inserted, coalesce(known_keys, 0) AS replaced,
       (sum(new_keys) OVER (PARTITION BY source ORDER BY load_date))::BIGINT AS bronze_rows
FROM days LEFT JOIN written USING (source, load_date)"""

LATE_ARTICLES_MISSED = f"""
WITH RECURSIVE {DAILY_LOADS}, {LAYERS}
SELECT a.source, a.link, if(b.source IS NULL, 'missing', 'different') AS problem,
       a.published_at AS full_published_at, b.published_at AS daily_published_at
FROM silver a LEFT JOIN daily_bronze b ON {_KEY_JOIN_CONDITION}
WHERE b.source IS NULL OR a.headline IS DISTINCT FROM b.headline
   OR a.body IS DISTINCT FROM b.body OR a.published_at IS DISTINCT FROM b.published_at"""

ALLOWANCE_RECOVERY = f"""
WITH RECURSIVE {DAILY_LOADS},
lost AS (
    SELECT *, unnest([1, 6, 24, 72, 168]) AS allowance_hours
    FROM judged_offers a ANTI JOIN daily_bronze b ON {_KEY_JOIN_CONDITION}
)
SELECT source, allowance_hours, count(DISTINCT [link]) AS lost_articles,
       count(DISTINCT [link]) FILTER (published_at > mark - to_hours(allowance_hours))
           AS within_reach
FROM lost GROUP BY ALL"""

FUTURE_DATED_ARTICLES = """
WITH future AS (
    SELECT source, link, published_at, loaded_at FROM raw_articles WHERE published_at > loaded_at
    QUALIFY row_number() OVER (PARTITION BY source, link ORDER BY published_at DESC, loaded_at) = 1
),
links AS (
    SELECT source, link, min(loaded_at)::DATE AS first_day, max(published_at) AS newest
    FROM raw_articles WHERE link IS NOT NULL GROUP BY ALL
)
SELECT f.*, count(l.link) AS blocked_links
FROM future f LEFT JOIN links l
  ON l.source = f.source AND l.first_day > f.loaded_at::DATE AND l.newest <= f.published_at
GROUP BY ALL"""

ARTICLE_REVISIONS = """
WITH versions AS (
    SELECT source, link, headline, body, published_at, min(loaded_at) AS first_seen,
           max(loaded_at) AS last_seen, count(*) AS sightings
    FROM raw_articles WHERE link IS NOT NULL GROUP BY ALL
)
SELECT source, link, (row_number() OVER history)::INT AS version_number, headline, published_at,
       first_seen, last_seen, lead(first_seen) OVER history AS next_seen, sightings,
       headline IS DISTINCT FROM lag(headline, 1, headline) OVER history AS headline_changed,
       body IS DISTINCT FROM lag(body, 1, body) OVER history AS body_changed
FROM versions
WINDOW history AS (PARTITION BY source, link
                   ORDER BY first_seen, published_at NULLS LAST, headline NULLS LAST,
                            body NULLS LAST)
QUALIFY count(*) OVER (PARTITION BY source, link) > 1"""
