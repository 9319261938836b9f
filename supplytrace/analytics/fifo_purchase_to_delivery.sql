-- The overlaps of each item's purchases and deliveries, laid end to end in date order.
WITH bought AS (
    SELECT *, sum(cantidad) OVER (PARTITION BY insumo_codigo ORDER BY fecha, id) AS up_to
    FROM compras WHERE cantidad > 0
), given AS (
    SELECT *, sum(cantidad) OVER (PARTITION BY insumo_codigo ORDER BY fecha, id) AS up_to
    FROM entregas_farmacia WHERE cantidad > 0
), supply AS (
    SELECT insumo_codigo, sum(cantidad) AS available FROM bought GROUP BY insumo_codigo
)
SELECT d.id AS entrega_id, p.id AS compra_id, insumo_codigo, proveedor,
       (least(d.up_to, p.up_to) - greatest(d.up_to - d.cantidad, p.up_to - p.cantidad))::DECIMAL(12, 2)
           AS cantidad,
       (d.fecha - p.fecha)::INT AS days_held
FROM given AS d JOIN bought AS p USING (insumo_codigo)
WHERE p.up_to > d.up_to - d.cantidad AND d.up_to > p.up_to - p.cantidad
UNION ALL
SELECT id, NULL, insumo_codigo, NULL, least(cantidad, up_to - coalesce(available, 0))::DECIMAL(12, 2), NULL
FROM given LEFT JOIN supply USING (insumo_codigo)
WHERE up_to > coalesce(available, 0)
