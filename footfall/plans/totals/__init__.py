"""Jobs that backfill, load, reconcile and monitor daily totals."""
