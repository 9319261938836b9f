-- The item-month totals of all of raw, against those of the loads before March 2026.
WITH earlier_rows AS (
    SELECT * FROM raw_rows WHERE _ingested_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY updated_at DESC, _ingested_at DESC) = 1
), earlier AS (
    SELECT insumo_codigo, periodo,
           [coalesce(sum(cantidad) FILTER (table_name = 'compras'), 0),
            coalesce(sum(cantidad) FILTER (table_name = 'entregas_farmacia'), 0),
            coalesce(sum(cantidad) FILTER (table_name = 'hc_registros'), 0),
            coalesce(sum(cantidad) FILTER (table_name = 'facturacion'), 0)] AS totals
    FROM earlier_rows GROUP BY insumo_codigo, periodo
)
SELECT insumo_codigo, periodo, purchased::DOUBLE AS qty_compra, delivered::DOUBLE AS qty_entrega,
       recorded::DOUBLE AS qty_hc, billed::DOUBLE AS qty_facturacion,
       CASE WHEN totals IS NULL THEN 'inserted'
            WHEN totals = [purchased, delivered, recorded, billed] THEN 'unchanged'
            ELSE 'updated' END AS action
FROM item_months LEFT JOIN earlier USING (insumo_codigo, periodo)
