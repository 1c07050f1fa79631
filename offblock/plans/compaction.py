"""Compact and recluster the fact table after repeated appends, without changing its data."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from offblock.plans.fact import FACT, Months, in_months, month_partitions
from offblock.session import create_small_df
from offblock.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 256 * 1024 * 1024


def file_statistics(warehouse: Warehouse) -> DataFrame:
    """Return the number of ``files``, ``bytes`` and ``rows`` in each month partition."""
    return (
        warehouse.table(FACT.name)
        .groupBy("month_start", "_metadata.file_name", "_metadata.file_size")
        .count()
        .groupBy("month_start")
        .agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("rows"),
        )
    )


def recluster(
    warehouse: Warehouse,
    months: Months | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite month partitions in cluster order, using the fewest files for the target size.

    Rewrites all months by default. Returns their ``file_statistics`` from before compaction.

    Small, unsorted files inflate a partition's size, so each partition is measured again after
    compaction and compacted further if it still has more files than it needs.
    """
    warehouse.require(FACT.name)
    month_filter = F.lit(True) if months is None else in_months(months)
    stats_df = file_statistics(warehouse).filter(month_filter)
    stats_before = pending = stats_df.collect()
    while pending:
        stats_after = _rewrite_months(warehouse, pending, target_bytes)
        pending = [
            row
            for row in stats_after
            if row.files > math.ceil(row.bytes / target_bytes)
        ]
    return create_small_df(warehouse.spark, stats_before, stats_df.schema)


def recluster_report(warehouse: Warehouse, stats_before: DataFrame) -> DataFrame:
    """Return control totals for each stored month, with file counts before and after compaction."""
    stats_after = (
        warehouse.table(FACT.name)
        .groupBy("month_start", "origin", "_metadata.file_name")
        .agg(F.count("*").alias("rows"), F.sum("arrdelay_filled").alias("minutes"))
        .groupBy("month_start")
        .agg(
            F.sum("rows").alias("fact_rows"),
            F.count_distinct("origin").alias("origins"),
            F.sum("minutes").alias("arrdelay_sum"),
            F.count_distinct("file_name").alias("files_after"),
        )
    )
    file_counts_before = stats_before.selectExpr(
        "month_start AS month", "files AS files_before"
    )
    return stats_after.join(
        file_counts_before, F.expr("month_start <=> month"), "left"
    ).select(
        "month_start",
        "fact_rows",
        "origins",
        "arrdelay_sum",
        "files_before",
        "files_after",
    )


def _rewrite_months(
    warehouse: Warehouse, month_stats: list[Row], target_bytes: int
) -> list[Row]:
    """Rewrite months, sized from their ``file_statistics``, and return the updated statistics."""
    file_counts = {
        row.month_start: math.ceil(row.bytes / target_bytes) for row in month_stats
    }
    warehouse.rewrite_partitions(
        FACT,
        warehouse.read(FACT).filter(in_months(file_counts)),
        month_partitions(file_counts),
        lambda df: FACT.arrange(
            df, file_count=lambda partition, _: file_counts[partition[0]]
        ),
    )
    return file_statistics(warehouse).filter(in_months(file_counts)).collect()
