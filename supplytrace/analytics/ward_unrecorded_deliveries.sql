-- Each ward's proportional part of the monthly clinical gaps.
WITH gaps AS (
    SELECT insumo_codigo, periodo, sum(cantidad) FILTER (table_name = 'entregas_farmacia') AS all_wards,
           greatest(all_wards - coalesce(sum(cantidad) FILTER (table_name = 'hc_registros'), 0), 0) AS gap
    FROM current_rows WHERE cantidad > 0 GROUP BY insumo_codigo, periodo
)
SELECT sector_destino, periodo, sum(cantidad)::DOUBLE AS delivered,
       sum(cantidad * (gap / all_wards)) AS unrecorded, unrecorded / delivered AS unrecorded_share
FROM current_rows JOIN gaps USING (insumo_codigo, periodo)
WHERE table_name = 'entregas_farmacia' AND cantidad > 0
GROUP BY sector_destino, periodo
