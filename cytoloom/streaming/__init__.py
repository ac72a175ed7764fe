"""Structured Streaming jobs that update tables incrementally, with exactly-once semantics across restarts.

Each ``*_writer`` takes a streaming DataFrame and a store, and returns a writer that the caller starts with
the trigger of their choice. Each ``*_job`` backfills such a stream from a stored table.
"""
