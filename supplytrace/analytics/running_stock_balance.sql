-- Each item's running balance of purchases minus deliveries, with the last 28 days' use.
WITH daily AS (
    SELECT insumo_codigo, fecha, coalesce(sum(cantidad) FILTER (table_name = 'compras'), 0) AS incoming,
           coalesce(sum(cantidad) FILTER (table_name = 'entregas_farmacia'), 0) AS outgoing
    FROM current_rows WHERE table_name IN ('compras', 'entregas_farmacia') GROUP BY insumo_codigo, fecha
)
SELECT insumo_codigo, fecha, incoming::DOUBLE AS purchased, outgoing::DOUBLE AS delivered,
       (sum(incoming - outgoing) OVER by_day)::DOUBLE AS balance,
       (sum(outgoing) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING))::DOUBLE AS delivered_28d,
       CASE WHEN delivered_28d > 0 THEN 28 * (balance / delivered_28d) END AS days_of_cover
FROM daily WINDOW by_day AS (PARTITION BY insumo_codigo ORDER BY fecha)
