-- Every change in the state of a stock position, with the start of the state it ends.
WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM existencias)
    QUALIFY [estado] IS DISTINCT FROM lag([estado]) OVER (PARTITION BY id ORDER BY captured_at)
)
SELECT id, captured_at AS changed_at, lag(estado) OVER in_time AS old_estado, estado AS new_estado,
       lag(captured_at) OVER in_time AS old_since, cantidad
FROM starts WINDOW in_time AS (PARTITION BY id ORDER BY captured_at)
QUALIFY old_since IS NOT NULL
