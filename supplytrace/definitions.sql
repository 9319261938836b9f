-- Terms that the statements of several jobs share.
WITH source_rows AS (
    SELECT 'compras' AS table_name, * FROM compras
    UNION ALL BY NAME SELECT 'entregas_farmacia' AS table_name, * FROM entregas_farmacia
    UNION ALL BY NAME SELECT 'hc_registros' AS table_name, * FROM hc_registros
    UNION ALL BY NAME SELECT 'facturacion' AS table_name, * FROM facturacion
), raw_rows AS (
    SELECT * REPLACE (cantidad::DECIMAL(12, 2) AS cantidad), date_trunc('month', fecha)::DATE AS periodo
    FROM (
        SELECT 'compras' AS table_name, * FROM raw_compras
        UNION ALL BY NAME SELECT 'entregas_farmacia' AS table_name, * FROM raw_entregas_farmacia
        UNION ALL BY NAME SELECT 'hc_registros' AS table_name, * FROM raw_hc_registros
        UNION ALL BY NAME SELECT 'facturacion' AS table_name, * FROM raw_facturacion
    )
), current_rows AS (
    SELECT * FROM raw_rows
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY updated_at DESC, _ingested_at DESC) = 1
), stages (table_name, stage, prefix) AS (
    VALUES ('compras', 'compra', 'compra'), ('entregas_farmacia', 'entrega_farmacia', 'entrega'),
           ('hc_registros', 'hc', 'hc'), ('facturacion', 'facturacion', 'facturacion')
), watermarks AS (
    SELECT table_name, max(last_ingested_at) AS last_ingested_at,
           coalesce(arg_max(watermark, last_ingested_at), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS watermark
    FROM stages LEFT JOIN ingest_state USING (table_name)
    GROUP BY table_name
), pending_rows AS (
    SELECT source_rows.* FROM source_rows JOIN watermarks USING (table_name) WHERE updated_at > watermark
), item_months AS (
    SELECT insumo_codigo, periodo, min(insumo_nombre) AS insumo_nombre, count(*) AS events,
           coalesce(sum(cantidad) FILTER (table_name = 'compras'), 0) AS purchased,
           coalesce(sum(cantidad) FILTER (table_name = 'entregas_farmacia'), 0) AS delivered,
           coalesce(sum(cantidad) FILTER (table_name = 'hc_registros'), 0) AS recorded,
           coalesce(sum(cantidad) FILTER (table_name = 'facturacion'), 0) AS billed,
           CASE WHEN delivered = 0 THEN 'sin_entrega'
                WHEN recorded = 0 AND billed = 0 THEN 'no_registrado_hc_ni_facturacion'
                WHEN recorded = 0 THEN 'no_registrado_hc'
                WHEN billed = 0 THEN 'no_registrado_facturacion'
                WHEN recorded <> delivered OR billed <> delivered THEN 'discrepancia'
                ELSE 'completo' END AS motivo
    FROM current_rows
    GROUP BY insumo_codigo, periodo
), indicators (indicador, definicion) AS (
    VALUES ('cobertura_hc',
            'Proporción de cantidad entregada por Farmacia que tiene registro en Historia Clínica. '
            || 'Hueco de captura, no necesariamente pérdida física.'),
           ('cobertura_facturacion',
            'Proporción de cantidad entregada por Farmacia que tiene registro de facturación.')
), monthly_coverage AS (
    SELECT indicador, periodo,
           sum(CASE indicador WHEN 'cobertura_hc' THEN recorded ELSE billed END)::DOUBLE AS numerador,
           sum(delivered)::DOUBLE AS denominador,
           coalesce(numerador / nullif(denominador, 0), 0) AS valor, definicion
    FROM item_months, indicators
    GROUP BY indicador, periodo, definicion
)
