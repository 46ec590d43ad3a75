"""Streaming jobs that incrementally update tables as Parquet files arrive in a landing directory.

Late data is never dropped, so there are no watermarks: the highest line or run number takes precedence regardless of
arrival order. Each micro-batch upserts under its own batch ID, making replays after a restart idempotent. By default,
a job processes the available files and returns; with ``every_seconds`` it keeps polling the directory.
"""
