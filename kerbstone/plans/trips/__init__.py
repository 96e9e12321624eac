"""Ingestion, storage, validation and analysis of green, yellow and for-hire trips."""
