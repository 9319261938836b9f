-- Each stock snapshot, with the ids that it gained and lost against the one before.
WITH positions AS (
    SELECT captured_at, id, cantidad, count(*) AS copies, dense_rank() OVER (ORDER BY captured_at) AS snapshot
    FROM existencias GROUP BY captured_at, id, cantidad
), gone AS (
    SELECT a.snapshot + 1 AS snapshot, count(*) AS ids
    FROM positions AS a ANTI JOIN positions AS b ON a.id = b.id AND b.snapshot = a.snapshot + 1
    GROUP BY 1
)
SELECT p.captured_at, sum(p.copies)::BIGINT AS rows_loaded, count(*) AS distinct_ids,
       count(*) FILTER (earlier.id IS NULL) AS ids_added, coalesce(max(gone.ids), 0) AS ids_gone,
       coalesce(sum(p.cantidad), 0)::DOUBLE AS cantidad
FROM positions AS p
LEFT JOIN positions AS earlier ON earlier.id = p.id AND earlier.snapshot = p.snapshot - 1
LEFT JOIN gone ON gone.snapshot = p.snapshot
GROUP BY p.captured_at
