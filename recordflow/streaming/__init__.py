"""Incremental versions of the loads and running counts, as Structured Streaming queries."""
