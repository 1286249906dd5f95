"""Structured Streaming jobs: replays, deduplication, lookup maintenance, windows and keyed state."""
