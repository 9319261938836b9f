-- Consecutive numbers, a document number and a review group for each delivery.
SELECT id, row_number() OVER (ORDER BY fecha, id) AS seq,
       row_number() OVER (PARTITION BY insumo_codigo ORDER BY fecha, id) AS item_seq,
       'RM-' || insumo_codigo || strftime(fecha, '-%Y%m%d') AS documento,
       ['A', 'B', 'C'][seq % 3 + 1] AS review_group
FROM entregas_farmacia
