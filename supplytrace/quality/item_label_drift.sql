-- Per item, the source rows whose name or unit is not the catalog's.
WITH compared AS (
    SELECT insumo_codigo, insumo_nombre, insumo_nombre <> nombre AS differs, s.unidad <> i.unidad AS other_unit,
           trim(regexp_replace(lower(nfc_normalize(insumo_nombre)), ' +', ' ', 'g'), ' ')
               = trim(regexp_replace(lower(nfc_normalize(nombre)), ' +', ' ', 'g'), ' ') AS alike
    FROM source_rows AS s JOIN insumos AS i ON codigo = insumo_codigo
)
SELECT insumo_codigo, count(*) AS total_rows, count(*) FILTER (differs AND alike) AS cosmetic_rows,
       count(*) FILTER (NOT alike) AS renamed_rows, count(*) FILTER (other_unit) AS other_unit_rows,
       count(DISTINCT insumo_nombre) AS spellings
FROM compared GROUP BY insumo_codigo HAVING bool_or(differs OR other_unit)
