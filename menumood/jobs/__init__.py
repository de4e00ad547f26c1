"""Batch jobs: each reads its input, applies operators, and writes and logs the results."""
