"""Command-line interface for operating the warehouse from a shell or scheduler."""
