"""Exact quantiles from a histogram, so only each group's distinct values are shuffled and sorted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.operators.windows import with_running_total


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``last_place`` and ``total`` to a histogram of ``value`` and ``frequency`` per group.

    ``last_place`` is the cumulative frequency: the 1-based ascending rank of the value's last
    occurrence. High-cardinality groups are split across tasks.
    """
    return with_running_total(
        histogram, "frequency", group_cols, ["value"], "last_place"
    )


def _value_at_rank(rank_expr: str) -> Column:
    return F.expr(f"min(if(frequency > 0 AND last_place >= {rank_expr}, value, NULL))")


def percentile(percent: int) -> Column:
    """Aggregate ``with_cumulative_counts`` rows to a nearest-rank percentile (no interpolation)."""
    return _value_at_rank(f"({percent} * total + 99) div 100")


def median() -> Column:
    """Aggregate ``with_cumulative_counts`` rows to the middle value, or mean of the middle two."""
    return (_value_at_rank("(total + 1) div 2") + _value_at_rank("total div 2 + 1")) / 2
