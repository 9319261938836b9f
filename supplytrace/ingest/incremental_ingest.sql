-- Per table, what loading the pending rows adds and leaves stored.
SELECT w.table_name, w.watermark AS previous_watermark, count(p.id) AS rows_inserted,
       coalesce(max(p.updated_at), w.watermark) AS watermark, 0::BIGINT AS rerun_rows,
       count(p.id) AS archive_rows,
       count(p.id) + (SELECT count(*) FROM raw_rows AS r WHERE r.table_name = w.table_name) AS raw_rows,
       least(count(p.id), 1) + (SELECT count(*) FROM ingest_state AS s WHERE s.table_name = w.table_name)
           AS state_rows
FROM watermarks AS w LEFT JOIN pending_rows AS p USING (table_name)
GROUP BY w.table_name, w.watermark
