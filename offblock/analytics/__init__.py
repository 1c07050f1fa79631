"""Analyses of delays and cancellations by time, location, carrier and aircraft."""
