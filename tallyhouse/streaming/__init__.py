"""Structured Streaming jobs. Each processes the data that has landed since its last run and then stops."""
