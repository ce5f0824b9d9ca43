"""Output tables for the jobs. All writes are safe to retry and never delete existing data."""
