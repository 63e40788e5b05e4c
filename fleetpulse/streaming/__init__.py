"""Incremental merges and Structured Streaming jobs for the curated tables."""
