-- Monthly coverage straight from the sources, unless one holds a row that a first load skips.
WITH measured (indicador, measured_table) AS (
    VALUES ('cobertura_hc', 'hc_registros'), ('cobertura_facturacion', 'facturacion')
)
SELECT indicador, date_trunc('month', fecha)::DATE AS periodo,
       coalesce(sum(cantidad) FILTER (table_name = measured_table), 0)::DOUBLE AS numerador,
       coalesce(sum(cantidad) FILTER (table_name = 'entregas_farmacia'), 0)::DOUBLE AS denominador,
       coalesce(numerador / nullif(denominador, 0), 0) AS valor
FROM source_rows, measured
WHERE NOT EXISTS (FROM source_rows WHERE epoch_us(updated_at) <= 0)
GROUP BY 1, 2
