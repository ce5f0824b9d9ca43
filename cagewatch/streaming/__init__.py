"""Structured Streaming jobs that consume the transaction feed as its files arrive."""
