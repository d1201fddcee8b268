"""Readers of raw extracts and of lake tables, writers of lake tables, the
load ledger and catalog registration."""
