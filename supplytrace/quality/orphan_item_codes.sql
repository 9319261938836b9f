-- Item codes that the catalog lacks, per table.
SELECT table_name, insumo_codigo, count(*) AS orphan_rows, count(DISTINCT id) AS distinct_ids, min(id) AS min_id
FROM (
    SELECT 'raw_' || table_name AS table_name, insumo_codigo, id FROM raw_rows
    UNION ALL SELECT 'backfill_entregas', insumo_codigo, id FROM backfill_entregas
    UNION ALL SELECT 'existencias', insumo_codigo, id FROM existencias
)
ANTI JOIN insumos ON codigo = insumo_codigo
WHERE insumo_codigo IS NOT NULL
GROUP BY table_name, insumo_codigo
