-- Count and quantity of the current purchases.
SELECT 'compra' AS stage, count(*) AS events, coalesce(sum(cantidad), 0)::DOUBLE AS cantidad
FROM current_rows WHERE table_name = 'compras'
