"""Structured Streaming jobs that incrementally update tables as files, fetches and observations arrive.

Snapshots can arrive weeks late and must not be dropped, so no job uses a watermark. Each job stores its state
in its output table, written under the micro-batch ID, which makes batch retries idempotent.
"""
