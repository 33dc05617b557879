"""Staging layer: CSV ingestion, hash key generation and CSV export."""
