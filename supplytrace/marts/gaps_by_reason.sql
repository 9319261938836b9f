-- The number of item-months per gap reason.
SELECT motivo, count(*) AS item_months FROM item_months GROUP BY motivo
