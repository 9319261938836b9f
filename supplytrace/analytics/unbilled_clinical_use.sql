-- Clinical records without an equal billing line in the next thirty days.
SELECT id AS hc_id, insumo_codigo, fecha, cantidad,
       coalesce(fecha + 30 > (SELECT max(fecha) FROM facturacion), true) AS still_open
FROM hc_registros AS h
WHERE cantidad > 0 AND NOT EXISTS (
    FROM facturacion AS f
    WHERE f.insumo_codigo = h.insumo_codigo AND f.cantidad = h.cantidad
      AND f.fecha BETWEEN h.fecha AND h.fecha + 30
)
