"""Decoding, validation and maintenance of the event detail table."""
