-- For each kind of knowledge, the records whose group holds one patient only, and what those give away.
WITH kinds (known) AS (
    VALUES ('item_month'), ('item_day'), ('item_month_clinician'), ('item_day_clinician')
), seen AS (
    SELECT known, nro_historia,
           (insumo_codigo, if(known LIKE '%day%', fecha, periodo), if(known LIKE '%clinician', profesional, '')) AS traits,
           count(DISTINCT nro_historia) OVER (PARTITION BY known, traits) = 1 AS singled_out
    FROM current_rows, kinds WHERE table_name = 'hc_registros' AND nro_historia <> ''
), linked AS (
    SELECT *, bool_or(singled_out) OVER (PARTITION BY known, nro_historia) AS exposed FROM seen
)
SELECT known, count(nro_historia) AS records, count(DISTINCT nro_historia) AS patients,
       count(DISTINCT traits) AS group_count, count(*) FILTER (singled_out) AS singled_out_records,
       count(DISTINCT nro_historia) FILTER (exposed) AS exposed_patients, count(*) FILTER (exposed) AS exposed_records
FROM kinds LEFT JOIN linked USING (known)
GROUP BY known
