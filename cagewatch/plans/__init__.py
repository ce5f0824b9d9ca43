"""Named queries. Each takes a SparkSession and the source data directory and returns a DataFrame.

Queries that write output use a new directory in the shared workspace, so they are safe to run
against production data at any time. ``sql/`` holds equivalent plain SQL queries for the tests.
"""
