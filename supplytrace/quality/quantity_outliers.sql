-- Deliveries more than six median absolute deviations from their item's median.
WITH measured AS (
    SELECT id, insumo_codigo, cantidad, (cantidad * 100)::BIGINT::DOUBLE AS hundredths
    FROM entregas_farmacia WHERE cantidad > 0
), usual AS (
    SELECT insumo_codigo, median(hundredths) AS centre, mad(hundredths) AS spread
    FROM measured GROUP BY insumo_codigo HAVING count(*) >= 10
)
SELECT id, insumo_codigo, cantidad, centre / 100 AS median_cantidad, spread / 100 AS mad,
       (hundredths - centre) / spread AS score
FROM measured JOIN usual USING (insumo_codigo)
WHERE spread > 0 AND abs(hundredths - centre) > 6 * spread
