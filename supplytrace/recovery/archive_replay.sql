-- All raw deliveries, with their archive folder and raw partition.
SELECT *, strftime(_ingested_at AT TIME ZONE 'UTC', '%Y/%m') AS archive_month,
       strftime(fecha, '%Y%m')::INT AS raw_month
FROM raw_entregas_farmacia
