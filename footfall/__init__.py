"""Batch and streaming analytics for behavioural events on Spark."""
