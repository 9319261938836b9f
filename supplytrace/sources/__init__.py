"""Data sources and sinks: Parquet directories, a source database, the archive and the warehouse."""
