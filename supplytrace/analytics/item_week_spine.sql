-- The deliveries of every catalog item in each of 66 weeks.
SELECT codigo AS insumo_codigo, week_start, week_start + 6 AS week_end, count(id) AS deliveries,
       coalesce(sum(cantidad), 0)::DOUBLE AS cantidad
FROM (SELECT codigo, DATE '2024-12-30' + 7 * unnest(range(66))::INT AS week_start FROM insumos)
LEFT JOIN entregas_farmacia AS d ON d.insumo_codigo = codigo AND fecha BETWEEN week_start AND week_start + 6
GROUP BY codigo, week_start
