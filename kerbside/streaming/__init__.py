"""Streaming jobs that process files as they arrive in a directory.

Every job must handle arbitrarily late data, so none can use a watermark, and without one Spark's
state store would grow without bound. Instead, the jobs merge each micro-batch with their own
stored tables, reading only the data that the batch can affect. Every write is idempotent, so
replaying a batch after a restart has no effect.
"""
