-- Every value that differs from the same column's in the version before.
WITH cells AS (
    UNPIVOT (
        SELECT DISTINCT * EXCLUDE (_batch_id, periodo)
            REPLACE (fecha::VARCHAR AS fecha, cantidad::VARCHAR AS cantidad)
        FROM raw_rows
    )
    ON COLUMNS(* EXCLUDE (table_name, id, updated_at, _ingested_at)) INTO NAME column_name VALUE new_value
)
SELECT table_name, id, _ingested_at AS ingested_at, column_name, updated_at,
       lag(new_value) OVER in_order AS old_value, new_value, lag(updated_at) OVER in_order = updated_at AS silent
FROM cells
WINDOW in_order AS (PARTITION BY table_name, id, column_name ORDER BY updated_at, _ingested_at)
QUALIFY old_value <> new_value
