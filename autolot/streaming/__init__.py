"""Structured Streaming jobs: commit-gated change feed, current-state upserts, dedup and running counts."""
