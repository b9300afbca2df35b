"""Readers and writers of the raw zone, curated zone and warehouse tables."""
