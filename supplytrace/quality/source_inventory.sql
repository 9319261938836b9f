-- Per source table: its size, and the ids that were updated, changed silently or deleted.
WITH sightings AS (
    SELECT DISTINCT * EXCLUDE (_ingested_at, _batch_id, periodo)
    FROM (FROM source_rows UNION ALL BY NAME FROM raw_rows)
), ids AS (
    SELECT table_name, id, count(DISTINCT updated_at) AS change_times, count(*) AS contents
    FROM sightings GROUP BY table_name, id
), sizes AS (
    SELECT table_name, id,
           32 + strlen(concat(insumo_codigo, insumo_nombre, unidad, proveedor, nro_comprobante, sector_destino,
                              nro_remito, nro_historia, profesional, nro_factura, obra_social)) AS bytes
    FROM source_rows
)
SELECT table_name, count(bytes) AS row_count, avg(bytes) AS avg_row_bytes,
       count(id) FILTER (change_times > 1) AS updated_ids,
       count(id) FILTER (contents > change_times) AS silently_changed_ids,
       count(id) FILTER (bytes IS NULL) AS deleted_ids,
       CASE WHEN deleted_ids > 0 THEN 'snapshot_merge' WHEN silently_changed_ids > 0 THEN 'repair'
            ELSE 'watermark' END AS load_method
FROM stages LEFT JOIN ids USING (table_name) LEFT JOIN sizes USING (table_name, id)
GROUP BY table_name
