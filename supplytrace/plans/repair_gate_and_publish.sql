-- Every id after a load and a repair, with the row that is then current.
WITH compared AS (
    SELECT table_name, id, s, c,
           coalesce(s.updated_at > watermark, false) AS loaded,
           NOT loaded AND s.id IS NOT NULL AND (c.id IS NULL OR s.updated_at > c.updated_at
               OR s.updated_at = c.updated_at AND s.content IS DISTINCT FROM c.content) AS repaired,
           (loaded OR repaired) AND coalesce(s.updated_at >= c.updated_at, true) AS replaced
    FROM (SELECT *, row(*COLUMNS(* EXCLUDE (table_name))) AS content FROM source_rows) s
    FULL JOIN (
        SELECT *, row(*COLUMNS(* EXCLUDE (table_name, periodo, _ingested_at, _batch_id))) AS content FROM current_rows
    ) c USING (table_name, id)
    JOIN watermarks USING (table_name)
)
SELECT table_name, id,
       if(replaced, s.insumo_codigo, c.insumo_codigo) AS insumo_codigo,
       if(replaced, s.fecha, c.fecha) AS fecha,
       if(replaced, s.cantidad, c.cantidad)::DOUBLE AS cantidad,
       coalesce(earlier_rows, 0) + (loaded OR repaired)::INT AS stored_rows,
       CASE WHEN s.id IS NULL THEN 'deleted_at_source' WHEN c.updated_at > s.updated_at THEN 'raw_newer'
            WHEN loaded THEN 'loaded' WHEN c.id IS NULL THEN 'recovered' WHEN repaired THEN 'corrected'
            ELSE 'unchanged' END AS outcome
FROM compared LEFT JOIN (SELECT table_name, id, count(*) AS earlier_rows FROM raw_rows GROUP BY ALL) USING (table_name, id)
