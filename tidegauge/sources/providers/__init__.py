"""Readers that parse each provider's raw responses into observations and an outcome per request."""
