"""Transformations from DataFrames to DataFrames. They change no stored table and never read the clock.

Most are lazy. Those that first measure their groups, or checkpoint a result for reuse, run a job when called.
"""
