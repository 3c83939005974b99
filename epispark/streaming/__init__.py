"""Incremental ingestion of newly landed bulletins with Structured Streaming."""
