-- Each month's ten largest clinical gaps.
SELECT periodo,
       row_number() OVER (PARTITION BY periodo ORDER BY delivered - recorded DESC, insumo_codigo)::INT
           AS position,
       insumo_codigo, (delivered - recorded)::DOUBLE AS unrecorded,
       unrecorded / sum(delivered - recorded) OVER (PARTITION BY periodo) AS share
FROM item_months WHERE delivered > recorded
QUALIFY position <= 10
