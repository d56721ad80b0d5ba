"""Structured Streaming jobs: running totals, hourly output, the live
machine board, row checks, exact de-duplication and the incremental
extract load, each restartable from its checkpoint."""
