-- Each batch with the greatest change time of all batches before it.
WITH batches AS (
    SELECT table_name, _batch_id, min(_ingested_at) AS ingested_at, max(updated_at) AS max_updated_at,
           greatest(TIMESTAMPTZ '1970-01-01 00:00:00+00', max(max(updated_at)) OVER (
               PARTITION BY table_name ORDER BY min(_ingested_at), _batch_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS previous_watermark
    FROM raw_rows GROUP BY table_name, _batch_id
)
SELECT table_name, _batch_id AS batch_id, ingested_at, count(*) AS stored_rows,
       count(DISTINCT id) AS distinct_ids, max_updated_at, previous_watermark,
       greatest(previous_watermark, max_updated_at) AS watermark,
       count(*) FILTER (updated_at <= previous_watermark) AS reread_rows
FROM raw_rows JOIN batches USING (table_name, _batch_id)
GROUP BY ALL
