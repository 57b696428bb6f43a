"""Streaming ingest of scan results."""
