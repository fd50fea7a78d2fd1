"""Readers for input tables, config files and provider responses, and file writers for external tools."""
