"""Structured Streaming jobs: continuous ingestion, scoring, monitoring and retraining."""
