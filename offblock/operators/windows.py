"""Ordered window calculations that avoid shuffling an entire group into a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.sources.scratch import checkpoint, materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def running_total(column: str, group_cols: Sequence[str], *order_cols: str) -> Column:
    """Return the inclusive cumulative sum of ``column``. Intended for pre-aggregated data."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(window)


def with_running_total(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the running total as ``output_col``, plus the group's ``total``, for groups of any size.

    Rows are range-partitioned, so a large group spans many partitions, each offset by the group's
    sum over the preceding ones. ``column`` must not be null; grouping keys may be.
    """
    range_key = F.struct(*group_cols, F.spark_partition_id().alias("_number"))
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn("_range", range_key)
    )
    keys = [f"_range.{key}" for key in group_cols]
    subtotals_df = partitioned_df.groupBy("_range").agg(F.sum(column).alias("_sum"))
    offsets_df = subtotals_df.select(
        "_range",
        (running_total("_sum", keys, "_range._number") - F.col("_sum")).alias("_start"),
        F.sum("_sum").over(Window.partitionBy(*keys)).alias("total"),
    )
    cumulative_sum = F.col("_start") + running_total(column, ["_range"], *order_cols)
    return (
        partitioned_df.join(offsets_df, "_range")
        .withColumn(output_col, cumulative_sum)
        .drop("_range", "_start")
    )


def with_sliding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    position: Column,
    frame: tuple[int, int],
    aggregates: Mapping[str, Column],
    block_size: int = 1024,
) -> DataFrame:
    """Add named ``aggregates`` over the group's rows within ``frame`` of each row's position.

    Positions are bucketed into blocks that are processed independently. Rows near a boundary are
    replicated to the neighbouring block, so the result matches one window over the whole group.
    """
    frame_start, frame_end = frame
    first_block = F.floor((position - max(frame_end, 0)) / block_size)
    last_block = F.floor((position - min(frame_start, 0)) / block_size)
    window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy("_position")
        .rangeBetween(frame_start, frame_end)
    )
    return (
        df.withColumn("_block", F.explode(F.sequence(first_block, last_block)))
        .withColumn("_position", position.cast("bigint"))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(F.floor(F.col("_position") / block_size) == F.col("_block"))
        .drop("_block", "_position")
    )


def number_rows(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a global 0-based row number in the given order, and return the result and its row count.

    The sort range-partitions the rows, and each partition is offset by the preceding row counts.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_cols).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    offsets = list(
        accumulate((partition_sizes.get(i, 0) for i in partition_ids), initial=0)
    )
    row_number = F.lit(offsets)[partition_id] + F.col("_id") % (1 << _ROW_BITS)
    return sorted_df.withColumn(output_col, row_number).drop("_id"), offsets[-1]
