"""Structured Streaming jobs: continuous export ingestion and continuous scoring."""
