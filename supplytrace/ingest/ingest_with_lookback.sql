-- The rows within 72 hours behind the watermark or after it, against their current raw rows.
SELECT table_name, s.id, s.updated_at, s.updated_at <= watermark AS in_overlap,
       CASE WHEN r.id IS NULL THEN 'new'
            WHEN r.updated_at > s.updated_at THEN 'ignored'
            WHEN r IS NOT DISTINCT FROM s THEN 'same'
            ELSE 'changed' END AS effect
FROM source_rows AS s
JOIN watermarks USING (table_name)
LEFT JOIN (SELECT * EXCLUDE (_ingested_at, _batch_id, periodo) FROM current_rows) AS r USING (table_name, id)
WHERE s.updated_at > watermark - INTERVAL 72 HOURS
