-- The ten newest loads, each with the distinct ids of its table up to then.
WITH newest AS (
    SELECT DISTINCT _ingested_at AS captured_at, table_name FROM raw_rows ORDER BY 1 DESC, 2 LIMIT 10
)
SELECT row_number() OVER (ORDER BY captured_at DESC, table_name)::INT AS position, captured_at, table_name,
       count(DISTINCT id) AS row_count
FROM newest JOIN raw_rows USING (table_name)
WHERE _ingested_at <= captured_at
GROUP BY captured_at, table_name
