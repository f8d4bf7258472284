"""Operators for preparing text corpora: scoring, deduplication, mixing,
tokenising, fingerprints, vector search and web archives."""
