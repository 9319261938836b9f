"""Warehouse-wide jobs started by a scheduler: the nightly load and the smoke test."""
