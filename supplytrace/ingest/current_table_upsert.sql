-- Every billing id of the source or of raw, with what a merge does to it.
WITH target AS (
    SELECT id, insumo_codigo, insumo_nombre, fecha, cantidad, unidad, nro_factura, obra_social, updated_at
    FROM current_rows WHERE table_name = 'facturacion'
)
SELECT s.*, CASE WHEN t.id IS NULL THEN 'inserted' WHEN s = t THEN 'unchanged' ELSE 'updated' END AS action
FROM facturacion AS s LEFT JOIN target AS t USING (id)
UNION ALL
SELECT *, 'deleted_at_source' FROM target ANTI JOIN facturacion USING (id)
