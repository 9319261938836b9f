-- Late loads, rewinds and batches without a state row.
WITH steps AS (
    SELECT *, epoch_us(last_ingested_at) - lag(epoch_us(last_ingested_at)) OVER in_order AS pause,
           lag(epoch_us(watermark)) OVER in_order - epoch_us(watermark) AS fall
    FROM (SELECT DISTINCT * FROM ingest_state)
    WINDOW in_order AS (PARTITION BY table_name ORDER BY last_ingested_at)
)
SELECT table_name, 'late_load' AS incident, last_ingested_at AS occurred_at, last_batch_id AS batch_id,
       pause // 1000000 AS amount
FROM steps WHERE pause > 27 * 3600 * 1e6
UNION ALL
SELECT table_name, 'rewind', last_ingested_at, last_batch_id, fall // 1000000 FROM steps WHERE fall > 0
UNION ALL
SELECT r.table_name, 'uncommitted', min(_ingested_at), _batch_id, count(*)
FROM raw_rows AS r ANTI JOIN ingest_state AS s ON s.table_name = r.table_name AND last_batch_id = _batch_id
GROUP BY r.table_name, _batch_id
