-- Source rows behind the watermark that differ from their current raw row.
SELECT table_name, id,
       concat_ws(',',
           CASE WHEN s.insumo_codigo <> r.insumo_codigo THEN 'insumo_codigo' END,
           CASE WHEN s.insumo_nombre <> r.insumo_nombre THEN 'insumo_nombre' END,
           CASE WHEN s.fecha <> r.fecha THEN 'fecha' END,
           CASE WHEN s.cantidad <> r.cantidad THEN 'cantidad' END,
           CASE WHEN s.unidad <> r.unidad THEN 'unidad' END,
           CASE WHEN s.proveedor <> r.proveedor THEN 'proveedor' END,
           CASE WHEN s.nro_comprobante <> r.nro_comprobante THEN 'nro_comprobante' END,
           CASE WHEN s.sector_destino <> r.sector_destino THEN 'sector_destino' END,
           CASE WHEN s.nro_remito <> r.nro_remito THEN 'nro_remito' END,
           CASE WHEN s.nro_historia <> r.nro_historia THEN 'nro_historia' END,
           CASE WHEN s.profesional <> r.profesional THEN 'profesional' END,
           CASE WHEN s.nro_factura <> r.nro_factura THEN 'nro_factura' END,
           CASE WHEN s.obra_social <> r.obra_social THEN 'obra_social' END,
           CASE WHEN s.updated_at <> r.updated_at THEN 'updated_at' END) AS differing_columns,
       s.updated_at AS source_updated_at, r.updated_at AS raw_updated_at,
       (s.cantidad - r.cantidad)::DOUBLE AS cantidad_difference
FROM source_rows AS s JOIN current_rows AS r USING (table_name, id) JOIN watermarks USING (table_name)
WHERE s.updated_at <= watermark AND differing_columns <> ''
