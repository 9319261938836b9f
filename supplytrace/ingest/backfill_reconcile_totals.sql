-- The export's totals per item and month against those of the source.
WITH usable AS (
    SELECT DISTINCT id, insumo_codigo, try_cast(fecha AS DATE) AS day,
           try_cast(cantidad AS DECIMAL(12, 2)) AS quantity
    FROM backfill_entregas
    WHERE id IS NOT NULL AND insumo_codigo IS NOT NULL AND day IS NOT NULL AND fecha >= '0001'
      AND fecha SIMILAR TO '\d{4}-\d\d-\d\d' AND cantidad SIMILAR TO '-?\d{1,10}(\.\d\d?)?'
), exported AS (
    SELECT insumo_codigo, date_trunc('month', day)::DATE AS periodo, sum(quantity) AS ours
    FROM usable GROUP BY ALL
), trusted_totals AS (
    SELECT insumo_codigo, date_trunc('month', fecha)::DATE AS periodo, sum(cantidad) AS theirs
    FROM entregas_farmacia GROUP BY ALL
)
SELECT insumo_codigo, periodo, ours::DOUBLE AS backfill_total, theirs::DOUBLE AS trusted_total,
       (coalesce(ours, 0) - coalesce(theirs, 0))::DOUBLE AS difference,
       CASE WHEN theirs IS NULL THEN 'only_backfill' WHEN ours IS NULL THEN 'only_trusted'
            WHEN ours = theirs THEN 'match' ELSE 'mismatch' END AS status
FROM exported FULL JOIN trusted_totals USING (insumo_codigo, periodo)
WHERE periodo IN (SELECT periodo FROM exported)
