-- Monthly totals and coverage from the rows known at each month end.
WITH month_ends AS (
    SELECT DISTINCT last_day(_ingested_at AT TIME ZONE 'UTC') + 1 AS as_of
    FROM raw_rows WHERE table_name <> 'compras'
), known AS (
    SELECT * FROM raw_rows JOIN month_ends ON _ingested_at AT TIME ZONE 'UTC' < as_of
    WHERE table_name <> 'compras'
    QUALIFY row_number() OVER (
        PARTITION BY as_of, table_name, id ORDER BY updated_at DESC, _ingested_at DESC) = 1
)
SELECT as_of, periodo,
       coalesce(sum(cantidad) FILTER (table_name = 'entregas_farmacia'), 0)::DOUBLE AS qty_entrega,
       coalesce(sum(cantidad) FILTER (table_name = 'hc_registros'), 0)::DOUBLE AS qty_hc,
       coalesce(sum(cantidad) FILTER (table_name = 'facturacion'), 0)::DOUBLE AS qty_facturacion,
       coalesce(qty_hc / nullif(qty_entrega, 0), 0) AS cobertura_hc,
       coalesce(qty_facturacion / nullif(qty_entrega, 0), 0) AS cobertura_facturacion
FROM known GROUP BY as_of, periodo
