"""Batch jobs that load flights from source files into the fact table and keep it up to date."""
