"""Structured Streaming jobs that update warehouse tables with exactly-once semantics.

Every ``start_*`` function returns the running query. By default it processes the available data and stops;
with ``every="1 minute"`` it keeps running. Restarting it on the same warehouse resumes from its checkpoint.
"""
