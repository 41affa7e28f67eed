"""Structured Streaming jobs: the landing-folder ingest and running reports."""
