"""Ingestion of source data into the warehouse: incremental loads, snapshots, backfills and merges."""
