-- Per item and month, the stage totals, their differences and the gap reason.
SELECT insumo_codigo, insumo_nombre, periodo, purchased::DOUBLE AS qty_compra,
       delivered::DOUBLE AS qty_entrega, recorded::DOUBLE AS qty_hc, billed::DOUBLE AS qty_facturacion,
       (purchased - delivered)::DOUBLE AS delta_compra_entrega,
       (delivered - recorded)::DOUBLE AS delta_entrega_hc,
       (delivered - billed)::DOUBLE AS delta_entrega_facturacion, motivo
FROM item_months
