-- All raw clinical rows with their partition.
SELECT *, strftime(fecha, '%Y%m')::INT AS raw_month FROM raw_hc_registros
