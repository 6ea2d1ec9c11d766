"""DuckDB SQL equivalents of the queries in ``tone``."""

from presstone.queries.layers_sql import DAILY_LOADS, IS_CURRENT, LAYERS
from presstone.queries.scenario import CUTOFF

_DATED_SCORE_CTES = f"""{LAYERS},
dated AS (
    SELECT source, published_at::DATE AS article_date, sentiment_score AS score FROM gold_articles
    WHERE published_at IS NOT NULL AND sentiment_score IS NOT NULL
),
days AS (
    SELECT * FROM gold_daily WHERE article_date IS NOT NULL AND avg_sentiment_score IS NOT NULL
)"""

_SOURCE_DATE_JOIN_CONDITION = (
    "a.source = b.source AND a.article_date IS NOT DISTINCT FROM b.article_date"
)

ARTICLES_SCORED = f"WITH {LAYERS} SELECT * FROM gold_articles"

SENTIMENT_BY_SOURCE_DAILY = f"WITH {LAYERS} SELECT * FROM gold_daily"

SENTIMENT_BY_SOURCE_TOTAL = f"WITH {LAYERS} SELECT * FROM gold_total"

BACKFILL_DAILY_REPORT = f"""
WITH RECURSIVE {DAILY_LOADS}, {LAYERS},
earlier AS (
    SELECT source, published_at::DATE AS article_date, avg(sentiment_score) AS mean,
           count(*) AS articles
    FROM daily_bronze JOIN article_scores USING (link) GROUP BY ALL
)
SELECT coalesce(a.source, b.source) AS source,
       coalesce(a.article_date, b.article_date) AS article_date,
       coalesce(a.articles, 0) AS articles_before, coalesce(b.total_articles, 0) AS articles_after,
       a.mean AS avg_before, b.avg_sentiment_score AS avg_after
FROM earlier a FULL JOIN gold_daily b ON {_SOURCE_DATE_JOIN_CONDITION}"""

MERGE_DAILY_REPORT = f"""
WITH {LAYERS},
earlier AS (
    SELECT source, published_at::DATE AS article_date, count(*) AS articles
    FROM (SELECT * FROM raw_articles WHERE loaded_at < '{CUTOFF}' QUALIFY {IS_CURRENT})
    JOIN article_scores USING (link) WHERE scored_at < '{CUTOFF}' GROUP BY ALL
)
SELECT a.*, b.articles AS previous_articles FROM gold_daily a LEFT JOIN earlier b ON {_SOURCE_DATE_JOIN_CONDITION}"""

SENTIMENT_ROLLING_WEEK = f"""
WITH {_DATED_SCORE_CTES}
SELECT a.source, a.article_date,
       count(*) FILTER (a.article_date - b.article_date < 7) AS week_articles,
       avg(score) FILTER (a.article_date - b.article_date < 7) AS week_avg,
       avg(score) FILTER (a.article_date - b.article_date >= 7) AS previous_week_avg
FROM days a JOIN dated b ON a.source = b.source AND a.article_date - b.article_date BETWEEN 0 AND 13
GROUP BY ALL"""

SENTIMENT_ROLLUP = f"""
WITH {LAYERS},
periods AS (
    SELECT 'all' AS grain, NULL::DATE AS period_start, * FROM gold_articles
    UNION ALL SELECT 'week', date_trunc('week', published_at)::DATE, * FROM gold_articles
    UNION ALL SELECT 'month', date_trunc('month', published_at)::DATE, * FROM gold_articles
)
SELECT grain, period_start, source, avg(sentiment_score) AS avg_sentiment_score,
       count(*) AS total_articles
FROM periods WHERE grain = 'all' OR published_at IS NOT NULL
GROUP BY grain, period_start, ROLLUP (source)"""

OUTLET_TONE_GAP = f"""
WITH {_DATED_SCORE_CTES},
own AS (
    SELECT source, article_date, count(*) AS articles, avg(score) AS outlet_avg
    FROM dated GROUP BY ALL
)
SELECT a.*, count(score) AS other_articles, avg(score) AS others_avg,
       outlet_avg - avg(score) AS tone_gap
FROM own a LEFT JOIN dated b ON a.article_date = b.article_date AND a.source <> b.source
GROUP BY a.source, a.article_date, articles, outlet_avg"""

OUTLET_TONE_CORRELATION = f"""
WITH {_DATED_SCORE_CTES},
shared AS (
    SELECT a.source AS source_a, b.source AS source_b, a.avg_sentiment_score AS x,
           b.avg_sentiment_score AS y
    FROM days a JOIN days b ON a.article_date = b.article_date AND a.source < b.source
)
SELECT source_a, source_b, count(*) AS shared_days, avg(x - y) AS mean_gap,
       CASE WHEN count(*) >= 3 AND max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9
            THEN corr(x, y) END AS correlation
FROM shared GROUP BY source_a, source_b"""

_ITERATION_CTES = ",".join(f"""
mood_{iteration} AS (
    SELECT article_date, avg(score - lean) AS mood
    FROM dated JOIN lean_{iteration - 1} USING (source) GROUP BY ALL
),
lean_{iteration} AS (
    SELECT source, avg(score - mood) AS lean
    FROM dated JOIN mood_{iteration} USING (article_date) GROUP BY ALL
)""" for iteration in range(1, 11))

OUTLET_TONE_ADJUSTED = f"""
WITH {_DATED_SCORE_CTES}, lean_0 AS (SELECT DISTINCT source, 0 AS lean FROM dated), {_ITERATION_CTES}
SELECT source, count(*) AS articles, avg(score) AS plain_avg, lean
FROM dated JOIN lean_10 USING (source) GROUP BY ALL"""

OUTLET_TONE_INTERVALS = f"""
WITH {_DATED_SCORE_CTES},
outlets AS (SELECT source, count(*) AS articles, avg(score) AS mean FROM dated GROUP BY ALL),
surpluses AS (
    SELECT source, articles, mean, article_date, sum(score - mean) AS surplus
    FROM dated JOIN outlets USING (source) GROUP BY ALL
)
SELECT source, count(*) AS days, articles, mean AS avg_sentiment_score,
       stddev_samp(surplus) * sqrt(count(*)) / articles AS standard_error,
       mean - 1.959963984540054 * standard_error AS lower_bound,
       mean + 1.959963984540054 * standard_error AS upper_bound
FROM surpluses GROUP BY source, articles, mean"""

TONE_SHIFT_DAYS = f"""
WITH {_DATED_SCORE_CTES},
compared AS (
    SELECT a.*, count(*) AS baseline_days, avg(b.avg_sentiment_score) AS baseline_avg,
           stddev_samp(b.avg_sentiment_score) AS deviation
    FROM days a JOIN days b
      ON a.source = b.source AND a.article_date - b.article_date BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT * EXCLUDE (deviation), (avg_sentiment_score - baseline_avg) / deviation AS z_score
FROM compared
WHERE baseline_days >= 7 AND deviation > 1e-9
  AND abs((avg_sentiment_score - baseline_avg) / nullif(deviation, 0)) > 3"""

EXTREME_ARTICLES = f"""
WITH {LAYERS},
first_scored AS (
    SELECT * FROM gold_articles WHERE published_at IS NOT NULL AND sentiment_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, link ORDER BY scored_at, sentiment_score) = 1
)
SELECT source, date_trunc('week', published_at)::DATE AS week_start,
       if(sentiment_score < 0, 'negative', 'positive') AS side,
       (row_number() OVER (PARTITION BY source, week_start, side
                           ORDER BY abs(sentiment_score) DESC, published_at DESC, link))::INT
           AS place,
       link, headline, sentiment_score
FROM first_scored WHERE sentiment_score <> 0 QUALIFY place <= 5"""

TONE_DISTRIBUTION = f"""
WITH {LAYERS},
tried AS (
    SELECT source, sentiment_score AS score, unnest(range(8))::INT AS bucket
    FROM gold_articles WHERE sentiment_score BETWEEN -1 AND 1
),
placed AS (
    SELECT *, score >= bucket / 4 - 1 AS from_start,
           score < bucket / 4 - 0.75 OR bucket = 7 AS by_end
    FROM tried
)
SELECT source, bucket, count(*) FILTER (from_start AND by_end) AS articles,
       count(*) FILTER (from_start AND by_end) / count(*) AS share,
       count(*) FILTER (by_end) / count(*) AS cumulative_share
FROM placed GROUP BY ALL"""

HEADLINE_TERM_TONE = rf"""
WITH {LAYERS},
uses AS (
    SELECT source, sentiment_score AS score,
           unnest(list_distinct([lower(w) FOR w IN regexp_extract_all(headline, '\pL+')])) AS term
    FROM gold_articles WHERE sentiment_score IS NOT NULL
),
own AS (SELECT term, source, count(*) AS articles, avg(score) AS outlet_avg FROM uses GROUP BY ALL),
overall AS (SELECT term, count(*) AS all_articles, avg(score) AS all_avg FROM uses GROUP BY ALL)
SELECT * FROM own JOIN overall USING (term) WHERE articles >= 5"""
