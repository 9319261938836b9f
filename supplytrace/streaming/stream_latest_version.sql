-- The current raw row of every delivery.
SELECT DISTINCT ON (id) * FROM raw_entregas_farmacia ORDER BY id, updated_at DESC, _ingested_at DESC
