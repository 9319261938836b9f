-- Ids that raw lacks behind the watermark, and ids that the source no longer has.
SELECT table_name, id, 'missing_in_raw' AS finding, 'ERROR' AS severity, updated_at
FROM source_rows JOIN watermarks USING (table_name) ANTI JOIN raw_rows USING (table_name, id)
WHERE updated_at <= watermark
UNION ALL
SELECT table_name, id, 'deleted_at_source', 'WARN', updated_at
FROM current_rows ANTI JOIN source_rows USING (table_name, id)
