"""Structured Streaming versions of the transaction and blacklist loads and the alerts."""
