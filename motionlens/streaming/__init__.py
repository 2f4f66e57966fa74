"""Structured Streaming jobs: continuous ingest and continuous scoring of landed upload files."""
