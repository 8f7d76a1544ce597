"""Idempotent writers that make batch retries and job reruns safe."""
