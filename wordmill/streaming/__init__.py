"""Structured Streaming jobs: incremental page ingestion, streaming term
points and windowed word counts.  Progress lives in checkpoints, so a
restarted query resumes where it stopped."""
