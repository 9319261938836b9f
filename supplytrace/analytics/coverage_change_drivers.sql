-- The items delivered in two successive months, and what they would have reached at their old rates.
WITH captured AS (
    SELECT indicador, insumo_codigo, periodo, delivered,
           CASE indicador WHEN 'cobertura_hc' THEN recorded ELSE billed END AS captured
    FROM item_months, indicators WHERE delivered > 0
), effects AS (
    SELECT new.indicador, new.periodo, old.periodo AS previous, count(*) AS common_items,
           sum(new.captured)::DOUBLE / sum(new.delivered)::DOUBLE AS reached,
           sum(old.captured::DOUBLE / old.delivered::DOUBLE * new.delivered) / sum(new.delivered)::DOUBLE AS expected,
           sum(old.captured)::DOUBLE / sum(old.delivered)::DOUBLE AS started
    FROM captured new JOIN captured old USING (indicador, insumo_codigo)
    WHERE new.periodo = old.periodo + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT effects.indicador, effects.periodo, common_items, new.valor - old.valor AS change,
       reached - expected AS capture_effect, expected - started AS mix_effect
FROM effects
JOIN monthly_coverage new USING (indicador, periodo)
JOIN monthly_coverage old ON old.indicador = effects.indicador AND old.periodo = previous
