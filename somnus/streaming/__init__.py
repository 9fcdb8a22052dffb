"""Structured Streaming jobs: features and EDF ingest as files land."""
