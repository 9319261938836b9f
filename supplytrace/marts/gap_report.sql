-- Reason, delivered and recorded quantity of every item-month.
SELECT insumo_codigo, motivo, delivered::DOUBLE AS qty_entrega, recorded::DOUBLE AS qty_hc FROM item_months
