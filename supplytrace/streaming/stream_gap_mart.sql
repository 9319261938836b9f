-- Stage totals and gap reason of every item-month.
SELECT insumo_codigo, periodo, purchased::DOUBLE AS qty_compra, delivered::DOUBLE AS qty_entrega,
       recorded::DOUBLE AS qty_hc, billed::DOUBLE AS qty_facturacion, motivo
FROM item_months
