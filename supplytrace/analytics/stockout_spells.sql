-- Runs of captures in which a stock position had nothing on hand.
WITH captures AS (
    SELECT *, count(*) FILTER (cantidad > 0) OVER in_time AS run, lead(captured_at) OVER in_time AS next_at
    FROM (SELECT DISTINCT * FROM existencias WHERE cantidad IS NOT NULL)
    WINDOW in_time AS (PARTITION BY id ORDER BY captured_at)
)
SELECT id, min(captured_at) AS started_at, first(insumo_codigo ORDER BY captured_at) AS insumo_codigo,
       count(*) AS captures, min(cantidad) AS lowest, last(next_at ORDER BY captured_at) AS restocked_at,
       (epoch_us(restocked_at) - epoch_us(started_at)) // 1000000 AS duration_seconds
FROM captures WHERE cantidad <= 0 GROUP BY id, run
