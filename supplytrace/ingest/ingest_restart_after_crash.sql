-- The current deliveries, and their stored rows, after the pending ones were appended twice.
WITH loaded AS (
    SELECT *, 0 AS attempt FROM raw_rows
    UNION ALL BY NAME SELECT *, unnest([1, 2]) AS attempt FROM pending_rows
)
SELECT id, insumo_codigo, insumo_nombre, fecha, cantidad::DOUBLE AS cantidad, unidad, sector_destino,
       nro_remito, updated_at, count(*) OVER (PARTITION BY id) AS stored_rows
FROM loaded WHERE table_name = 'entregas_farmacia'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, attempt DESC, _ingested_at DESC) = 1
