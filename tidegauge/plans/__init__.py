"""Idempotent end-to-end jobs that combine operators and write to a store."""
