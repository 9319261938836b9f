-- Every exported delivery in the declared types, with its first problem.
WITH parsed AS (
    SELECT *,
        CASE WHEN fecha SIMILAR TO '\d{4}-\d\d-\d\d' AND fecha >= '0001' THEN try_cast(fecha AS DATE) END
            AS day,
        CASE WHEN cantidad SIMILAR TO '-?\d{1,10}(\.\d\d?)?' THEN try_cast(cantidad AS DECIMAL(12, 2)) END
            AS quantity,
        coalesce(nullif(regexp_extract(updated_at, '[+-]\d\d:\d\d$'), ''), '+00:00') AS zone,
        CASE WHEN updated_at SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?([+-]\d\d:[0-5]\d)?'
                  AND updated_at >= '0001' AND updated_at[12:13] < '24' AND zone[2:] <= '18:00'
             THEN try_cast(replace(updated_at, zone, '') || zone AS TIMESTAMPTZ) END AS instant
    FROM backfill_entregas
)
SELECT id, insumo_codigo, insumo_nombre, day AS fecha, quantity AS cantidad, unidad, sector_destino,
       nro_remito, instant AS updated_at,
       CASE WHEN id::VARCHAR || insumo_codigo || insumo_nombre || p.fecha || p.cantidad || unidad
                 || sector_destino || nro_remito || p.updated_at IS NULL THEN 'null_value'
            WHEN day IS NULL THEN 'bad_fecha'
            WHEN quantity IS NULL THEN 'bad_cantidad'
            WHEN instant IS NULL THEN 'bad_updated_at'
            WHEN insumo_codigo NOT IN (SELECT codigo FROM insumos) THEN 'unknown_item' END AS problem
FROM parsed AS p
