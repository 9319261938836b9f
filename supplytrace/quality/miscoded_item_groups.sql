-- The groups of item codes that have stood on the same rows.
WITH RECURSIVE codes AS (
    SELECT DISTINCT table_name, id, insumo_codigo FROM raw_rows
), links AS (
    SELECT DISTINCT a.insumo_codigo AS code, b.insumo_codigo AS other
    FROM codes AS a JOIN codes AS b USING (table_name, id) WHERE a.insumo_codigo <> b.insumo_codigo
), reached (origin, code) AS (
    SELECT code, code FROM links GROUP BY code HAVING code < min(other)
    UNION
    SELECT origin, other FROM reached JOIN links USING (code)
)
SELECT code AS insumo_codigo, group_code, count(*) OVER (PARTITION BY group_code) AS group_size, direct_links
FROM (SELECT code, min(origin) AS group_code FROM reached GROUP BY code)
JOIN (SELECT code, count(*) AS direct_links FROM links GROUP BY code) USING (code)
