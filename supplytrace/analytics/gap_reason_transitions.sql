-- Pairs of gap reasons in adjacent months of one item.
SELECT a.motivo AS from_motivo, b.motivo AS to_motivo, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.motivo) AS share
FROM item_months AS a
JOIN item_months AS b ON a.insumo_codigo = b.insumo_codigo AND b.periodo = last_day(a.periodo) + 1
GROUP BY a.motivo, b.motivo
