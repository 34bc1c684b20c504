"""Structured Streaming jobs: continuous ingest, answering, upserts and counts."""
