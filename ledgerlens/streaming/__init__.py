"""Structured Streaming versions of the event reports.

Each stream reads a raw table folder as a file stream, keeps its state in
Spark's checkpointed state store or in tables it maintains, and writes
through ``foreachBatch`` sinks that are idempotent per batch id, so a query
stopped at any point and restarted from its checkpoint neither loses nor
repeats output.
"""
