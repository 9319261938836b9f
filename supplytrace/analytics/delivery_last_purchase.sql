-- Each delivery with the latest purchase of its item up to its date.
SELECT d.id AS entrega_id, d.insumo_codigo, d.fecha, p.id AS compra_id, p.fecha AS compra_fecha, p.proveedor,
       (d.fecha - p.fecha)::INT AS days_since
FROM entregas_farmacia AS d
LEFT JOIN compras AS p ON p.insumo_codigo = d.insumo_codigo AND p.fecha <= d.fecha AND p.cantidad > 0
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY p.fecha DESC, p.id DESC) = 1
