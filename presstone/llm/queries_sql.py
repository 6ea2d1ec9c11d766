"""DuckDB SQL reference implementations of selected corpus queries, using all-pairs comparison."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT a.vec_id AS query_id, b.vec_id, list_dot_product(a.vector, b.vector)::BIGINT AS score
    FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id WHERE a.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20"""

SIMILARITY_CLASSES = r"""
WITH RECURSIVE texts AS (
    SELECT coalesce(text, '') AS text, min(doc_id) AS node, count(*) AS copies
    FROM documents GROUP BY 1
),
worded AS (SELECT node, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts),
shingles AS (
    SELECT DISTINCT node,
           unnest([array_to_string(words[n:n + 4], ' ')
                   FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY node) AS size FROM shingles),
links AS (
    SELECT a.node, b.node AS other FROM sized a JOIN sized b USING (shingle) WHERE a.node <> b.node
    GROUP BY a.node, b.node, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT node, node AS origin FROM texts
    UNION SELECT other, origin FROM reached JOIN links USING (node)
),
classes AS (SELECT node, min(origin) AS class_id FROM reached GROUP BY node),
linked AS (
    SELECT links.node, sum(copies) AS others FROM links JOIN texts ON texts.node = other GROUP BY 1
)
SELECT doc_id, class_id, (copies - 1 + coalesce(others, 0))::BIGINT AS n_links
FROM documents JOIN texts ON texts.text = coalesce(documents.text, '')
JOIN classes USING (node) LEFT JOIN linked USING (node)"""
