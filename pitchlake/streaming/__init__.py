"""Structured Streaming jobs: incremental bronze and silver, live summaries, monitor refresh."""
