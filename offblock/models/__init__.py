"""Statistical models of flight delays and cancellations."""
