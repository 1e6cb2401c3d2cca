"""Structured Streaming jobs: request de-duplication and hourly request monitors."""
