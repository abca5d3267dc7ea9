"""Structured Streaming jobs: hot-item boards, landing and CSV backfill."""
