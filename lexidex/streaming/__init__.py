"""Streaming jobs: the search log, fetches and pages read as streams."""
