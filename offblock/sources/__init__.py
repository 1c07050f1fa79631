"""Readers and writers for input tables, manifests, CSV files, the data lake and the warehouse."""
