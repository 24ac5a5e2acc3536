"""Structured Streaming jobs: bar files and prediction requests as they arrive."""
