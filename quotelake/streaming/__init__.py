"""Structured Streaming jobs: incremental curation, ingest, live marts and fact upserts."""
