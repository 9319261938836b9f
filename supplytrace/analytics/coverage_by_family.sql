-- Totals and coverage over a cube of family and month.
SELECT ['family_month', 'family', 'month', 'total'][grouping(familia, periodo) + 1] AS level, familia, periodo,
       coalesce(sum(cantidad) FILTER (table_name = 'entregas_farmacia'), 0)::DOUBLE AS qty_entrega,
       coalesce(sum(cantidad) FILTER (table_name = 'hc_registros'), 0)::DOUBLE AS qty_hc,
       coalesce(sum(cantidad) FILTER (table_name = 'facturacion'), 0)::DOUBLE AS qty_facturacion,
       coalesce(qty_hc / nullif(qty_entrega, 0), 0) AS cobertura_hc,
       coalesce(qty_facturacion / nullif(qty_entrega, 0), 0) AS cobertura_facturacion
FROM current_rows LEFT JOIN insumos ON codigo = insumo_codigo
WHERE table_name <> 'compras'
GROUP BY CUBE (familia, periodo) HAVING count(*) > 0
