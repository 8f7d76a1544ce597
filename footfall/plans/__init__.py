"""Batch jobs and reports, grouped by domain.

Each has a DataFrame transformation and an entry point taking ``(spark, data_dir)`` that applies it
to the tables in a data directory. Where possible, an accompanying ``.sql`` file provides the
equivalent query in plain SQL.
"""
