"""Structured Streaming jobs: continuous upserts, de-duplication and ingestion monitoring."""
