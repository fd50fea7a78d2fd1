"""Ingest, validate, analyse and monitor economic time series on Apache Spark."""

__version__ = "0.3.0"
