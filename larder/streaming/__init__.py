"""Structured Streaming ingestion with exactly-once, restartable micro-batch writes."""
