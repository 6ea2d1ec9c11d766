"""DuckDB reference SQL for a full rebuild. The other runs need XML parsing, which DuckDB lacks."""

from presstone.queries.layers_sql import LAYERS

REBUILD_ALL_TABLES = f"""
WITH {LAYERS}
SELECT source, raw_rows,
       (SELECT count(*) FROM silver t WHERE t.source = r.source) AS silver_rows,
       (SELECT count(*) FROM gold_articles t WHERE t.source = r.source) AS scored_rows,
       (SELECT count(*) FROM gold_daily t WHERE t.source = r.source) AS report_days,
       avg_sentiment_score
FROM (SELECT source, count(*) AS raw_rows FROM raw_articles GROUP BY ALL) r
LEFT JOIN gold_total USING (source)"""
