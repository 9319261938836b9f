-- The distinct source versions of the billing history.
SELECT DISTINCT * EXCLUDE (_ingested_at, _batch_id) FROM raw_facturacion
