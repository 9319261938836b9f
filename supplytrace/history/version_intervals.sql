-- The changes of content of each delivery, with the time that each was valid.
WITH versions AS (
    SELECT *, (insumo_codigo, insumo_nombre, fecha, cantidad, unidad, sector_destino, nro_remito) AS content
    FROM raw_entregas_farmacia
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY _ingested_at DESC) = 1
), changes AS (
    SELECT * FROM versions
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY updated_at)
)
SELECT id, row_number() OVER in_time AS version, insumo_codigo, insumo_nombre, fecha, cantidad, unidad,
       sector_destino, nro_remito, updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM changes WINDOW in_time AS (PARTITION BY id ORDER BY updated_at)
