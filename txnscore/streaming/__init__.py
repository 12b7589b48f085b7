"""Structured Streaming jobs: scoring, running counts, hourly profiles and label upserts."""
