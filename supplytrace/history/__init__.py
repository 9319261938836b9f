"""Change auditing and point-in-time analysis over the raw history tables."""
