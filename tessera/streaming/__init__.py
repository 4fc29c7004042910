"""Structured Streaming versions of the incremental jobs (trip report, de-duplicated landing, best epochs)."""
