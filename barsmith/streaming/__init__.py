"""Structured Streaming jobs: continuous landing, silver, monthly summary and trade bars."""
