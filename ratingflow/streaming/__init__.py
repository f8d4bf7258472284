"""Structured Streaming jobs: ingest, window analytics, alerts,
recommendations and whole-stream totals.

Each job takes a streaming DataFrame of raw topic records (from Kafka, or a
replay of stored records) and output folders, starts its queries with a
checkpoint per query, and returns the started queries. Batch output written
from ``foreachBatch`` replaces its own ``batch_id=N`` folder, so a retried
batch never duplicates rows.
"""
