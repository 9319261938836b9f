-- Between the last captures of two months: what an item had, received, used and still has.
WITH closes AS (
    SELECT max(captured_at) AS opened_at, lead(max(captured_at)) OVER (ORDER BY max(captured_at)) AS closed_at
    FROM existencias GROUP BY date_trunc('month', captured_at)
), stock AS (
    SELECT insumo_codigo, captured_at, coalesce(sum(cantidad), 0) AS on_hand, count(*) - count(cantidad) AS unknown_rows
    FROM (SELECT DISTINCT * FROM existencias) GROUP BY ALL
), flows AS (
    SELECT a.insumo_codigo, opened_at, closed_at, a.on_hand AS had, b.on_hand AS has,
           a.unknown_rows + b.unknown_rows AS unknown_rows,
           coalesce(sum(cantidad) FILTER (table_name = 'entregas_farmacia'), 0) AS received,
           coalesce(sum(cantidad) FILTER (table_name = 'hc_registros'), 0) AS used
    FROM closes
    JOIN stock a ON a.captured_at = opened_at
    JOIN stock b ON b.captured_at = closed_at AND b.insumo_codigo = a.insumo_codigo
    LEFT JOIN current_rows moved
        ON moved.insumo_codigo = a.insumo_codigo AND fecha >= opened_at::DATE AND fecha < closed_at::DATE
    GROUP BY ALL
)
SELECT insumo_codigo, opened_at, closed_at, had::DOUBLE AS opening, received::DOUBLE AS delivered,
       used::DOUBLE AS recorded, has::DOUBLE AS closing, (had + received - used - has)::DOUBLE AS unexplained, unknown_rows
FROM flows
