-- One event per current row of the four stages.
SELECT prefix || '-' || id AS evento_id, insumo_codigo || strftime(fecha, '-%Y-%m') AS trazabilidad_id, stage,
       insumo_codigo, insumo_nombre, fecha, cantidad::DOUBLE AS cantidad, unidad,
       coalesce(nro_comprobante, nro_remito, profesional, nro_factura) AS documento,
       table_name AS origen_tabla, id AS origen_id, coalesce(nro_historia, '') AS paciente_ref
FROM current_rows JOIN stages USING (table_name)
