-- Each chart's runs of records without a pause of more than seven days.
WITH paused AS (
    SELECT *, fecha - lag(fecha) OVER (PARTITION BY nro_historia ORDER BY fecha) AS pause
    FROM current_rows WHERE nro_historia <> ''
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 7) OVER (PARTITION BY nro_historia ORDER BY fecha) AS episode
    FROM paused
)
SELECT sha256(nro_historia || 'sal-de-prueba') AS paciente_ref, episode, min(fecha) AS first_fecha,
       max(fecha) AS last_fecha, count(*) AS records, count(DISTINCT insumo_codigo) AS item_count,
       sum(cantidad)::DOUBLE AS cantidad
FROM numbered GROUP BY nro_historia, episode
