"""Structured Streaming jobs that keep the warehouse tables up to date, as an alternative to the nightly run.

Each job stores its checkpoint and tables under one directory and resumes from there on restart.
Jobs are idempotent: a micro-batch replayed by Spark produces the same result.
"""
