-- Monthly volume, share and rank of suppliers, wards and insurers.
WITH monthly AS (
    SELECT role, lower(trim(typed, ' ')) AS party, periodo, count(*) AS events, sum(cantidad) AS quantity
    FROM current_rows UNPIVOT (typed FOR role IN (proveedor, sector_destino, obra_social))
    GROUP BY ALL
)
SELECT role, party, periodo, events, quantity::DOUBLE AS cantidad,
       coalesce(quantity / nullif(sum(quantity) OVER peers, 0), 0) AS share,
       rank() OVER (peers ORDER BY quantity DESC)::INT AS position
FROM monthly WINDOW peers AS (PARTITION BY role, periodo)
