-- The captured stock rows that differ from their position's row before.
WITH changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM existencias)
    QUALIFY (insumo_codigo, sector, asignado_a, cantidad, estado) IS DISTINCT FROM
        lag((insumo_codigo, sector, asignado_a, cantidad, estado)) OVER (PARTITION BY id ORDER BY captured_at)
)
SELECT *, row_number() OVER (PARTITION BY id ORDER BY captured_at) AS version FROM changes
