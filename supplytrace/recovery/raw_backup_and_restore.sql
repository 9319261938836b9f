-- Raw rows per table and month, before and after the full backup of 22 March 2026.
SELECT table_name, periodo, count(*) FILTER (_ingested_at < TIMESTAMPTZ '2026-03-22 00:00:00+00') AS full_rows,
       count(*) - full_rows AS incremental_rows, count(*) AS restored_rows,
       count(DISTINCT id) AS restored_ids, sum(cantidad)::DOUBLE AS restored_cantidad
FROM raw_rows GROUP BY table_name, periodo
