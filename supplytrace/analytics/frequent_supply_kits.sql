-- Sets of two to four items that at least five delivery notes contain.
WITH RECURSIVE lines AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS item_notes
    FROM (
        SELECT DISTINCT nro_remito, insumo_codigo AS item FROM entregas_farmacia
        WHERE cantidad > 0 AND nro_remito <> ''
    )
    QUALIFY item_notes >= 5
), subsets (nro_remito, items, top_notes) AS (
    SELECT nro_remito, [item], item_notes FROM lines
    UNION ALL
    SELECT nro_remito, list_append(items, item), greatest(top_notes, item_notes)
    FROM subsets JOIN lines USING (nro_remito) WHERE item > items[-1] AND len(items) < 4
)
SELECT array_to_string([replace(replace(code, '\', '\\'), '+', '\+') FOR code IN items], '+') AS kit,
       len(items)::INT AS kit_size, count(*) AS notes,
       count(*) / top_notes AS confidence
FROM subsets WHERE len(items) > 1 GROUP BY items, top_notes HAVING count(*) >= 5
