"""Effective sample size weighting for groups of correlated flights."""

from pyspark.sql import Column


def effective_sample_weight(group_size: Column, correlation: float) -> Column:
    """Return each flight's weight, in independent observations, in a group of ``group_size``.

    Flights at the same place and time share weather, so their outcomes are correlated (Kish's
    design effect). A group's total weight stays below ``1 / correlation`` regardless of its size,
    so neither a hub nor a large number of duplicate records can dominate the fit.
    """
    return 1 / (1 + correlation * (group_size - 1))
