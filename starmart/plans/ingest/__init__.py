"""Ingest raw CSV extracts into typed star schema tables."""
