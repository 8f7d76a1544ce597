"""Health checks for the record log and its consumers."""
