-- Deliveries without an equal clinical row from 24 hours before to 72 hours after.
SELECT id AS entrega_id, insumo_codigo, sector_destino, cantidad, updated_at + INTERVAL 72 HOURS AS due_at
FROM entregas_farmacia AS d
WHERE cantidad > 0 AND NOT EXISTS (
    FROM hc_registros AS h
    WHERE h.insumo_codigo = d.insumo_codigo AND h.cantidad = d.cantidad
      AND h.updated_at BETWEEN d.updated_at - INTERVAL 24 HOURS AND d.updated_at + INTERVAL 72 HOURS
)
