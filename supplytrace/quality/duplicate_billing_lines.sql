-- Current billing lines that repeat a line with a smaller id.
SELECT id, min(id) OVER same_line AS original_id, nro_factura, insumo_codigo, fecha,
       cantidad::DOUBLE AS cantidad, count(*) OVER same_line AS group_size
FROM current_rows WHERE nro_factura <> ''
WINDOW same_line AS (PARTITION BY nro_factura, insumo_codigo, fecha, cantidad)
QUALIFY id > original_id
