"""Column expressions for exact quantities, UTC timestamps, strict parsing, text normalization and pseudonymization."""
