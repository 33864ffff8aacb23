"""Structured Streaming jobs: ingest, detection with fan-out, tumbling profiles."""
