-- Current deliveries and clinical records of three units within a range of dates.
SELECT stage, id AS origen_id, insumo_codigo, fecha, cantidad::DOUBLE AS cantidad, unidad
FROM current_rows JOIN stages USING (table_name)
WHERE stage IN ('entrega_farmacia', 'hc') AND unidad IN ('pieza', 'vial', 'blíster')
  AND fecha BETWEEN DATE '2025-10-15' AND DATE '2026-01-31'
