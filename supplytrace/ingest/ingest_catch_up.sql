-- The loads that cover all deliveries in spans of 90 days, each from the oldest pending change.
WITH RECURSIVE loads (load_number, watermark) AS (
    SELECT 0, TIMESTAMPTZ '1970-01-01 00:00:00+00'
    UNION ALL
    SELECT load_number + 1, max(updated_at)
    FROM (
        SELECT load_number, updated_at FROM loads JOIN entregas_farmacia ON updated_at > watermark
        QUALIFY updated_at < min(updated_at) OVER () + INTERVAL 2160 HOURS
    )
    GROUP BY load_number
)
SELECT load_number, watermark, count(*) - lag(count(*), 1, 0) OVER (ORDER BY load_number) AS rows_inserted,
       count(*) AS raw_rows
FROM loads JOIN entregas_farmacia ON updated_at <= watermark AND epoch_us(updated_at) > 0
GROUP BY load_number, watermark
