-- The deliveries dated Monday to Friday.
SELECT id, insumo_codigo, fecha, isodow(fecha)::INT AS iso_weekday, cantidad, sector_destino
FROM entregas_farmacia WHERE iso_weekday <= 5
