-- Source rows up to the watermark against distinct raw ids, per table.
WITH counts AS (
    SELECT table_name, watermark,
           (SELECT count(*) FROM source_rows AS s WHERE s.table_name = w.table_name AND updated_at <= watermark)
               AS source_rows,
           (SELECT count(DISTINCT id) FROM raw_rows AS r WHERE r.table_name = w.table_name) AS raw_distinct_ids
    FROM watermarks AS w
)
SELECT *, raw_distinct_ids - source_rows AS difference, difference = 0 AS passed,
       CASE WHEN difference < 0 THEN 'ERROR' WHEN difference > 0 THEN 'WARN' END AS severity,
       min(difference) OVER () >= 0 AS marts_allowed
FROM counts
