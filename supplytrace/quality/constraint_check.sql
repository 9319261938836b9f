-- Nulls per column, and repeated ids, in the export of old deliveries.
WITH findings AS (
    SELECT 'not_null' AS rule, column_name, violations
    FROM (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM backfill_entregas)
    UNPIVOT (violations FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'duplicate_keys', 'id', count(id) FROM (SELECT id FROM backfill_entregas GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'surplus_rows', 'id', count(id) - count(DISTINCT id) FROM backfill_entregas
)
SELECT *, (SELECT count(*) FROM backfill_entregas) AS rows_checked, violations = 0 AS passed FROM findings
