"""Tallyward: ingest, clean, store and report healthcare billing records on Spark."""

__version__ = "0.1.0"
