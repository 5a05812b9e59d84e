"""Streaming jobs that keep the event tables and rollups current as updates arrive."""
