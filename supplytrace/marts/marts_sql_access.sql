-- Events, items and coverage per month.
SELECT periodo, sum(events)::BIGINT AS events, count(*) AS item_count,
       count(*) FILTER (motivo = 'completo') AS complete_items,
       coalesce(sum(recorded) / nullif(sum(delivered), 0), 0) AS cobertura_hc,
       coalesce(sum(billed) / nullif(sum(delivered), 0), 0) AS cobertura_facturacion
FROM item_months GROUP BY periodo
