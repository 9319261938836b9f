-- The events, with chart numbers hashed under the trial pepper.
SELECT prefix || '-' || id AS evento_id, insumo_codigo, fecha, cantidad::DOUBLE AS cantidad,
       coalesce(nro_comprobante, nro_remito, profesional, nro_factura) AS documento,
       coalesce(sha256(nro_historia || 'sal-de-prueba'), '') AS paciente_ref
FROM current_rows JOIN stages USING (table_name)
