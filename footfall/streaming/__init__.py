"""Structured Streaming jobs. All of them keep late events and handle replayed batches idempotently."""
