"""Structured Streaming jobs: landing binary order records, typed entries, revenue windows and custom state."""
