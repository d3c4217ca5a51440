"""What two of the plans compute, stated once more as DuckDB SQL over a corpus's tables.

The statements compare everything with everything, so they are an independent check of the plans.
"""

NEAREST_SIGN_CODES_SQL = """
WITH codes AS (
    SELECT DISTINCT vec_id,
           [coalesce(x > 0 AND NOT isnan(x), false)::DOUBLE FOR x IN embedding] AS bits
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) > 0
), pairs AS (
    SELECT query.vec_id AS query_id, query.bits, other.vec_id AS neighbor_id,
           round(list_distance(query.bits, other.bits) ^ 2)::INT AS distance
    FROM codes AS query JOIN codes AS other ON len(query.bits) = len(other.bits)
    WHERE query.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id, bits ORDER BY distance, neighbor_id)::INT AS rank,
       neighbor_id, distance
FROM pairs
QUALIFY rank <= 10
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, source, string_split(text, chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (
        SELECT n, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM numbered
    )
), spread AS (
    SELECT trimmed, trimmed != '' AND count(DISTINCT source) >= 10 AS goes
    FROM lines
    GROUP BY trimmed
), cleaned AS (
    SELECT n, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
           count(*) FILTER (goes) AS removed
    FROM lines JOIN spread USING (trimmed)
    GROUP BY n
)
SELECT doc_id, text, coalesce(removed, 0) AS n_removed_lines
FROM numbered LEFT JOIN cleaned USING (n)
"""
