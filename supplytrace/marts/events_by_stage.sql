-- The number of current rows per stage.
SELECT stage, count(*) AS events FROM current_rows JOIN stages USING (table_name) GROUP BY stage
