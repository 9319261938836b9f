-- Distinct changes per table in the days that start at 09:00 UTC.
WITH changes AS (
    SELECT DISTINCT table_name, id, updated_at AT TIME ZONE 'UTC' AS utc, fecha FROM raw_rows
)
SELECT table_name,
       (date_trunc('day', utc - INTERVAL 9 HOURS) + INTERVAL 9 HOURS) AT TIME ZONE 'UTC' AS window_start,
       count(*) AS changes, count(*) FILTER (utc::DATE - fecha > 7) AS backdated, min(fecha) AS oldest_fecha
FROM changes GROUP BY ALL
