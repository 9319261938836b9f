"""Data quality checks that validate the warehouse against its sources, its catalog and its own log."""
