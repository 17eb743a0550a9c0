"""Structured Streaming jobs that keep published tables current as lookups and feed records
arrive, resuming from their checkpoints after a stop."""
