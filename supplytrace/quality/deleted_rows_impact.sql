-- Per table and month, the current rows that the source has deleted.
SELECT table_name, periodo, count(*) AS events, sum(r.cantidad)::DOUBLE AS cantidad,
       count(*) FILTER (s.id IS NULL) AS deleted_events,
       coalesce(sum(r.cantidad) FILTER (s.id IS NULL), 0)::DOUBLE AS deleted_cantidad,
       coalesce(deleted_cantidad / nullif(sum(r.cantidad), 0), 0) AS deleted_share
FROM current_rows AS r LEFT JOIN source_rows AS s USING (table_name, id)
GROUP BY table_name, periodo
