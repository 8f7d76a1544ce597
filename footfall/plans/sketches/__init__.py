"""Approximate aggregations using bounded-size data sketches."""
