"""Structured Streaming ingest of landed quotes and payloads into bar tables."""
