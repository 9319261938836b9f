-- Runs of three or more months in which an item was billed below its deliveries.
WITH short AS (
    SELECT *, datediff('month', lag(periodo) OVER (PARTITION BY insumo_codigo ORDER BY periodo), periodo) AS step
    FROM item_months WHERE delivered > billed
), runs AS (
    SELECT *, max(periodo) FILTER (step IS DISTINCT FROM 1) OVER (PARTITION BY insumo_codigo ORDER BY periodo)
        AS first_month
    FROM short
)
SELECT insumo_codigo, first_month, max(periodo) AS last_month, count(*) AS months,
       sum(delivered - billed)::DOUBLE AS unbilled
FROM runs GROUP BY insumo_codigo, first_month HAVING count(*) >= 3
