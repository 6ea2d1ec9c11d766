"""DuckDB SQL equivalent of ``fetch_pages``. The other ingestion queries need markup parsing."""

FETCH_PAGES = """
SELECT url,
       CASE WHEN html <> '' THEN 'ok' WHEN fetch_id IS NULL THEN 'missing' ELSE 'empty' END
           AS outcome,
       nullif(html, '') AS html
FROM (SELECT DISTINCT decoded_url AS url FROM link_lookups WHERE status AND url IS NOT NULL)
LEFT JOIN fetched_pages p USING (url)
QUALIFY row_number() OVER (
    PARTITION BY url ORDER BY coalesce(p.html, '') = '', fetched_at DESC, fetch_id DESC) = 1"""
