"""Structured Streaming jobs: bronze landing, incremental gold, windowed activity."""
