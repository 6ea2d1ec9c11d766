"""DuckDB reference SQL for the queries in ``scores``."""

from presstone.queries.layers_sql import IS_CURRENT, LAYERS, WHITE_SPACE
from presstone.queries.scenario import RUN_CLOCK

PROMPT = """
'Headline: ' || coalesce(headline, 'None') || chr(10) || chr(10)
    || 'Body: ' || coalesce(substring(body, 1, 500), 'None')"""

# Expects a ``prompts`` table with ``link`` and ``prompt`` columns.
WORD_LIST_SCORES = r"""
word_list_scores AS (
    SELECT link, coalesce(sum(weight) / nullif(sum(abs(weight)), 0), 0) AS sentiment_score
    FROM (SELECT link, lower(unnest(regexp_extract_all(prompt, '\pL+'))) AS word FROM prompts)
    LEFT JOIN tone_words USING (word) GROUP BY ALL
)"""

_PROMPT_CTES = f"""{LAYERS},
prompts AS (
    SELECT link, {PROMPT} AS prompt FROM silver WHERE link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY published_at DESC NULLS FIRST, source) = 1
)"""

_NUMBER_PATTERN = rf"^{WHITE_SPACE}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){WHITE_SPACE}*$"

_PARSED_REPLY_CTES = f"""
numbered AS (
    SELECT *, TRY_CAST(regexp_extract(reply, '{_NUMBER_PATTERN}', 1) AS DOUBLE) AS number,
           row_number() OVER (PARTITION BY link ORDER BY replied_at, reply_id) AS turn
    FROM model_replies
),
judged AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN 'error'
                WHEN number IS NULL OR NOT isfinite(number) THEN 'unparsable'
                WHEN abs(number) > 1 THEN 'clamped' ELSE 'ok' END AS outcome,
           CASE outcome WHEN 'ok' THEN number WHEN 'clamped' THEN sign(number) END
               AS sentiment_score
    FROM numbered
),
pending AS (
    SELECT DISTINCT link FROM raw_articles ANTI JOIN article_scores USING (link)
    WHERE link IS NOT NULL
)"""

UNSCORED_ARTICLES = (
    f"WITH {LAYERS} SELECT * FROM silver ANTI JOIN article_scores USING (link)"
)

BUILD_PROMPT = (
    f"WITH {_PROMPT_CTES} SELECT * FROM prompts ANTI JOIN article_scores USING (link)"
)

PARSE_SCORE = f"WITH {_PARSED_REPLY_CTES} SELECT reply_id, link, outcome, sentiment_score FROM judged"

SCORE_ARTICLES = f"""
WITH {_PROMPT_CTES}, {WORD_LIST_SCORES}
SELECT *, TIMESTAMP '{RUN_CLOCK}' AS scored_at FROM word_list_scores"""

SCORE_INCREMENTAL = f"""
WITH {_PARSED_REPLY_CTES}
SELECT link, sentiment_score, TIMESTAMP '{RUN_CLOCK}' AS scored_at
FROM pending JOIN judged USING (link) WHERE turn = 1 AND sentiment_score IS NOT NULL"""

SCORE_RETRY_ROUNDS = f"""
WITH {_PARSED_REPLY_CTES}
SELECT link, coalesce(min(turn) FILTER (sentiment_score IS NOT NULL), count(turn)) AS attempts,
       if(count(sentiment_score) > 0, 'scored', 'pending') AS status,
       arg_min(sentiment_score, turn) FILTER (sentiment_score IS NOT NULL) AS sentiment_score
FROM pending LEFT JOIN judged USING (link) GROUP BY link"""

COMPACT_SCORES = f"""
WITH {LAYERS}
SELECT * FROM valid_scores
JOIN (SELECT link, count(*) - 1 AS rows_removed FROM article_scores GROUP BY link) USING (link)"""

STALE_SCORES = f"""
WITH {LAYERS},
last_scored AS (SELECT link, max(scored_at) AS last_scored_at FROM article_scores GROUP BY ALL),
scored AS (
    SELECT * FROM raw_articles JOIN last_scored USING (link)
    WHERE loaded_at <= last_scored_at QUALIFY {IS_CURRENT}
)
SELECT source, link, last_scored_at, a.headline AS scored_headline, b.headline AS current_headline,
       substring(a.body, 1, 500) IS DISTINCT FROM substring(b.body, 1, 500) AS body_changed
FROM scored a JOIN silver b USING (source, link)
WHERE body_changed OR a.headline IS DISTINCT FROM b.headline"""

RESCORE_STALE_ARTICLES = f"""
WITH stale AS ({STALE_SCORES}),
replaced AS (
    SELECT link, count(*) AS rows_replaced FROM article_scores SEMI JOIN stale USING (link)
    GROUP BY link
)
SELECT *, 0::BIGINT AS rows_replaced FROM article_scores ANTI JOIN stale USING (link)
UNION ALL SELECT * FROM ({SCORE_ARTICLES}) JOIN replaced USING (link)"""

SCORING_COVERAGE_DAILY = f"""
WITH {LAYERS},
first_scored AS (
    SELECT link, min(scored_at) AS scored_at FROM article_scores
    WHERE sentiment_score IS NOT NULL GROUP BY ALL
)
SELECT source, published_at::DATE AS article_date, count(*) AS articles,
       count(scored_at) AS scored_articles, count(scored_at) / count(*) AS coverage,
       median((epoch_us(scored_at) - epoch_us(published_at)) / 3.6e9) AS median_wait_hours
FROM silver LEFT JOIN first_scored USING (link) GROUP BY ALL"""

SCORER_AGREEMENT = f"""
WITH {_PROMPT_CTES}, {WORD_LIST_SCORES},
paired AS (
    SELECT source, a.sentiment_score AS x, b.sentiment_score AS y
    FROM silver JOIN word_list_scores a USING (link) JOIN valid_scores b USING (link)
)
SELECT source, count(*) AS pairs, avg(x - y) AS mean_difference,
       avg(abs(x - y)) AS mean_absolute_difference,
       avg((sign(x) = sign(y))::INT) AS same_sign_share,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM paired GROUP BY source"""

SCORE_REPEATABILITY = f"""
WITH {LAYERS},
repeated AS (
    SELECT link, count(*) AS n, var_pop(sentiment_score) * count(*) AS squares,
           min(sentiment_score) AS lowest, max(sentiment_score) AS highest
    FROM (SELECT DISTINCT * FROM article_scores WHERE abs(sentiment_score) <= 1)
    GROUP BY link HAVING n > 1
)
SELECT source, count(*) AS rescored_links, count(*) FILTER (lowest = highest) AS same_score,
       count(*) FILTER (lowest < 0 AND highest > 0) AS opposite_signs,
       sqrt(sum(squares) / sum(n - 1)) AS model_noise
FROM silver JOIN repeated USING (link) GROUP BY source"""

LINK_VARIANTS = rf"""
WITH {LAYERS}
SELECT source,
       regexp_extract(lower(link), '(?s)^\s*(?:https?://)?([^?#]*?)/?(?:[?#].*|\s*)$', 1)
           AS address,
       count(*) AS links, min(link) AS lowest_link, count(sentiment_score) AS scored_links,
       max(sentiment_score) - min(sentiment_score) AS score_range
FROM silver LEFT JOIN valid_scores USING (link) GROUP BY source, address HAVING links > 1"""

MODEL_FAILURES_DAILY = f"""
WITH {_PARSED_REPLY_CTES}
SELECT replied_at::DATE AS reply_date, count(*) AS calls,
       count(*) FILTER (outcome = 'error') AS errors,
       count(*) FILTER (outcome = 'unparsable') AS unparsable,
       count(*) FILTER (outcome = 'clamped') AS clamped,
       count(link) FILTER (turn > 1) AS repeat_calls,
       count(*) FILTER (sentiment_score IS NULL) / count(*) AS failure_rate
FROM judged GROUP BY ALL"""
