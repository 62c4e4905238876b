"""Structured Streaming jobs that ingest landing files as they arrive.

The jobs do not use watermarks, because late-arriving data must always be processed. Each micro-batch is applied
idempotently, so restarting from a checkpoint neither loses nor duplicates rows.
"""
