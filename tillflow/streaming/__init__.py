"""Structured Streaming jobs: the store fold, receipts, velocity, archive, incremental runs, preview."""
