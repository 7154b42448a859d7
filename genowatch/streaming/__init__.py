"""Structured Streaming ingest of delivery archives arriving in an inbox."""
