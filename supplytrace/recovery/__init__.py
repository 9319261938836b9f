"""Recovery and maintenance of the raw history: archive replay, backups, audits and compaction."""
