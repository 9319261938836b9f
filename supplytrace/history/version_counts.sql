-- Stored rows, loads and updates per id.
SELECT table_name, id, count(*) AS stored_rows, count(DISTINCT _ingested_at) AS extracts,
       count(DISTINCT updated_at) AS versions, min(updated_at) AS first_updated_at,
       max(updated_at) AS last_updated_at, count(DISTINCT periodo) AS months
FROM raw_rows GROUP BY table_name, id
