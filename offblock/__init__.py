"""Spark pipeline for flight on-time data: raw CSV ingestion, a fact table and analytics."""

__version__ = "0.1.0"
