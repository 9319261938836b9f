-- The gap mart after the pending rows are loaded, unless a raw table then lacks rows.
WITH loaded AS (
    SELECT * EXCLUDE (periodo), false AS is_new FROM raw_rows
    UNION ALL BY NAME SELECT *, true AS is_new FROM pending_rows
), latest AS (
    SELECT * FROM loaded
    QUALIFY row_number() OVER (
        PARTITION BY table_name, id ORDER BY updated_at DESC, is_new DESC, _ingested_at DESC) = 1
), incomplete AS (
    SELECT table_name FROM source_rows AS s GROUP BY table_name
    HAVING count(*) > (SELECT count(*) FROM latest WHERE latest.table_name = s.table_name)
), totals AS (
    SELECT insumo_codigo, min(insumo_nombre) AS insumo_nombre, date_trunc('month', fecha)::DATE AS periodo,
           coalesce(sum(cantidad) FILTER (table_name = 'compras'), 0) AS purchased,
           coalesce(sum(cantidad) FILTER (table_name = 'entregas_farmacia'), 0) AS delivered,
           coalesce(sum(cantidad) FILTER (table_name = 'hc_registros'), 0) AS recorded,
           coalesce(sum(cantidad) FILTER (table_name = 'facturacion'), 0) AS billed
    FROM latest GROUP BY ALL
)
SELECT insumo_codigo, insumo_nombre, periodo, purchased::DOUBLE AS qty_compra,
       delivered::DOUBLE AS qty_entrega, recorded::DOUBLE AS qty_hc, billed::DOUBLE AS qty_facturacion,
       (purchased - delivered)::DOUBLE AS delta_compra_entrega,
       (delivered - recorded)::DOUBLE AS delta_entrega_hc,
       (delivered - billed)::DOUBLE AS delta_entrega_facturacion,
       CASE WHEN delivered = 0 THEN 'sin_entrega'
            WHEN recorded = 0 AND billed = 0 THEN 'no_registrado_hc_ni_facturacion'
            WHEN recorded = 0 THEN 'no_registrado_hc'
            WHEN billed = 0 THEN 'no_registrado_facturacion'
            WHEN recorded <> delivered OR billed <> delivered THEN 'discrepancia'
            ELSE 'completo' END AS motivo
FROM totals WHERE NOT EXISTS (FROM incomplete)
