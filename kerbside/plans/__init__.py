"""Batch jobs: each reads from the given paths, applies operators and writes its result."""
