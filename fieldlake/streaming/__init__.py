"""Structured Streaming jobs that incrementally update tables as files land.

Data can arrive months late and must still be processed, so no job uses a watermark. Each ``keep_``
function starts a query that stores its checkpoint and tables in one folder, resuming from that
checkpoint if it exists. The corresponding ``read_`` function returns the current result.
"""
