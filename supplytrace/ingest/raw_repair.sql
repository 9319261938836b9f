-- Source rows behind the watermark that raw lacks, or that would replace a different current row.
SELECT table_name, s.id, s.updated_at, CASE WHEN r.id IS NULL THEN 'new' ELSE 'changed' END AS effect
FROM source_rows AS s
JOIN watermarks USING (table_name)
LEFT JOIN (SELECT * EXCLUDE (_ingested_at, _batch_id, periodo) FROM current_rows) AS r USING (table_name, id)
WHERE s.updated_at <= watermark AND (r.id IS NULL OR r.updated_at <= s.updated_at AND r IS DISTINCT FROM s)
