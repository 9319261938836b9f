-- The row count of every raw table and mart against what is expected of it.
WITH sizes (table_name, row_count, expected) AS (
    VALUES ('raw.compras', (SELECT count(*) FROM raw_compras), (SELECT count(*) FROM compras)),
           ('raw.entregas_farmacia', (SELECT count(*) FROM raw_entregas_farmacia),
            (SELECT count(*) FROM entregas_farmacia)),
           ('raw.hc_registros', (SELECT count(*) FROM raw_hc_registros), NULL),
           ('raw.facturacion', (SELECT count(*) FROM raw_facturacion), NULL),
           ('marts.insumo_evento', (SELECT count(*) FROM current_rows), NULL),
           ('marts.trazabilidad_gap', (SELECT count(*) FROM item_months), NULL),
           ('marts.indicador_cobertura', (SELECT count(*) FROM monthly_coverage), NULL)
)
SELECT *, coalesce(row_count = expected, row_count > 0) AS ok FROM sizes
