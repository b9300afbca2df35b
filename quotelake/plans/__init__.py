"""Composed jobs: ingest, curate, warehouse load, maintenance and the refresh."""
