"""Structured Streaming queries: ingest, live classification and summaries.

Sinks are written from ``foreachBatch`` into partitions keyed by the batch id
with dynamic partition overwrite, or through Spark's file sink with its
commit log: a batch replayed after a failure replaces its own output, so
restarts from the checkpoint neither lose nor duplicate rows.
"""
