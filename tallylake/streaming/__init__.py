"""Structured Streaming versions of the transaction load and the monthly mart."""
