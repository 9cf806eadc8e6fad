"""Streaming and incremental ingest of landed history lines."""
