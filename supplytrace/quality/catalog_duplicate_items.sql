-- Pairs of items with equal digits whose names are at most one code point apart.
WITH names AS (
    SELECT codigo, unidad, replace(lower(nombre), ' ', '') AS plain,
           regexp_replace(nombre, '[^0-9]', '', 'g') AS digits,
           [plain[:place - 1] || plain[place + 1:] FOR place IN generate_series(1, length(plain))] AS shortened
    FROM insumos
)
SELECT a.codigo AS codigo_a, b.codigo AS codigo_b, (a.plain <> b.plain)::INT AS distance,
       a.unidad = b.unidad AS same_unit
FROM names AS a JOIN names AS b ON a.digits = b.digits AND a.codigo < b.codigo
WHERE a.plain = b.plain OR a.plain IN b.shortened OR b.plain IN a.shortened
   OR len([pair FOR pair IN list_zip(a.shortened, b.shortened) IF pair[1] = pair[2]]) > 0
