-- Item-months before 2026 whose totals differ from those known at the end of 2025.
WITH states (state, known_before) AS (
    VALUES ('old', TIMESTAMPTZ '2026-01-01 00:00:00+00'), ('new', TIMESTAMPTZ 'infinity')
), known AS (
    SELECT * FROM raw_rows JOIN states ON _ingested_at < known_before
    QUALIFY row_number() OVER (
        PARTITION BY state, table_name, id ORDER BY updated_at DESC, _ingested_at DESC) = 1
), totals AS (
    SELECT state, insumo_codigo, periodo,
           coalesce(sum(cantidad) FILTER (table_name = 'entregas_farmacia'), 0) AS delivered,
           coalesce(sum(cantidad) FILTER (table_name = 'hc_registros'), 0) AS recorded,
           coalesce(sum(cantidad) FILTER (table_name = 'facturacion'), 0) AS billed,
           CASE WHEN delivered = 0 THEN 'sin_entrega'
                WHEN recorded = 0 AND billed = 0 THEN 'no_registrado_hc_ni_facturacion'
                WHEN recorded = 0 THEN 'no_registrado_hc'
                WHEN billed = 0 THEN 'no_registrado_facturacion'
                WHEN recorded <> delivered OR billed <> delivered THEN 'discrepancia'
                ELSE 'completo' END AS motivo
    FROM (SELECT DISTINCT state, insumo_codigo, periodo FROM raw_rows, states)
    LEFT JOIN known USING (state, insumo_codigo, periodo)
    GROUP BY state, insumo_codigo, periodo
)
SELECT insumo_codigo, periodo, a.delivered::DOUBLE AS old_entrega, b.delivered::DOUBLE AS new_entrega,
       a.recorded::DOUBLE AS old_hc, b.recorded::DOUBLE AS new_hc, a.billed::DOUBLE AS old_facturacion,
       b.billed::DOUBLE AS new_facturacion, a.motivo AS old_motivo, b.motivo AS new_motivo
FROM totals AS a JOIN totals AS b USING (insumo_codigo, periodo)
WHERE a.state = 'old' AND b.state = 'new' AND periodo < DATE '2026-01-01'
  AND [a.delivered, a.recorded, a.billed] <> [b.delivered, b.recorded, b.billed]
