-- Lag and pending rows per table at 09:00 UTC on 1 April 2026.
SELECT table_name, watermark, last_ingested_at,
       floor((epoch_us(TIMESTAMPTZ '2026-04-01 09:00:00+00') - epoch_us(watermark)) / 1e6)::BIGINT AS lag_seconds,
       count(id) AS pending_rows, min(updated_at) AS oldest_pending,
       coalesce(last_ingested_at + INTERVAL 27 HOURS < TIMESTAMPTZ '2026-04-01 09:00:00+00', true) AS stale
FROM watermarks LEFT JOIN pending_rows USING (table_name)
GROUP BY table_name, watermark, last_ingested_at
