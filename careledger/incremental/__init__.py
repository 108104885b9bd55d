"""Incremental updates of stored tables from change feeds, without full rebuilds.

Each batch is a single commit, so an interrupted job resumes where it left off. Batches are also idempotent
by content: duplicate deliveries, arrival order and batch boundaries do not affect the result.
"""
