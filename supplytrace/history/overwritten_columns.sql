-- Per source column, the versions whose value differs from that of the version before.
WITH cells AS (
    UNPIVOT (
        SELECT DISTINCT * EXCLUDE (_batch_id, periodo)
            REPLACE (fecha::VARCHAR AS fecha, cantidad::VARCHAR AS cantidad)
        FROM raw_rows
    )
    ON COLUMNS(* EXCLUDE (table_name, id, updated_at, _ingested_at)) INTO NAME column_name VALUE content
), corrected AS (
    SELECT table_name, column_name, id, lag(updated_at) OVER in_order = updated_at AS silent
    FROM cells
    WINDOW in_order AS (PARTITION BY table_name, id, column_name ORDER BY updated_at, _ingested_at)
    QUALIFY content <> lag(content) OVER in_order
), source_columns AS (
    SELECT table_name, unnest(['insumo_codigo', 'insumo_nombre', 'fecha', 'cantidad', 'unidad'] || own) AS column_name
    FROM (VALUES ('compras', ['proveedor', 'nro_comprobante']),
                 ('entregas_farmacia', ['sector_destino', 'nro_remito']),
                 ('hc_registros', ['nro_historia', 'profesional']),
                 ('facturacion', ['nro_factura', 'obra_social'])) AS tables (table_name, own)
)
SELECT table_name, column_name, count(DISTINCT id) AS corrected_ids, count(id) AS corrections,
       count(*) FILTER (silent) AS silent_corrections
FROM source_columns LEFT JOIN corrected USING (table_name, column_name)
GROUP BY table_name, column_name
