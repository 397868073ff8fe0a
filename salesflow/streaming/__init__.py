"""Structured Streaming jobs.

Each job keeps its checkpoint and outputs in its own directory on shared storage, and resumes from
the checkpoint when restarted with that directory. Spark may replay the last micro-batch after a
restart, so all writes are idempotent.
"""
