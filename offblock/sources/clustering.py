"""Repartitioning for clustered tables: routes each row to the task that writes its output file.

Range partitioning would evaluate the input twice, once for sampling, and may split even the
smallest partition. Files are instead planned from row counts, which are much cheaper to query.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.joins import join_lookup
from offblock.operators.windows import running_total
from offblock.schemas import BIGINT, struct
from offblock.session import create_small_df
from offblock.sources.scratch import materialize

# Maps a partition's values and row count to its number of output files.
FileCount = Callable[[tuple, int], int]

# Small partitions are packed into a task up to this many rows, which it can sort without spilling.
_ROWS_PER_TASK = 500_000


def repartition_by_cluster(
    df: DataFrame,
    sizes: DataFrame,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
    get_file_count: FileCount,
) -> DataFrame:
    """Repartition ``df`` so each table partition's files cover disjoint clustering key ranges.

    ``sizes`` holds the row ``count`` per combination of partition and clustering column values.
    Approximate or incomplete counts cause uneven file sizes, but never drop rows.
    """
    spark = df.sparkSession
    partition_key = F.struct(*partition_by)
    totals_df = sizes.groupBy(*partition_by).agg(F.sum("count").alias("count"))
    counts_df = totals_df.select(partition_key, "count")
    totals = sorted(counts_df.collect(), key=lambda row: -row[1])
    row_counts = [count for _, count in totals]
    file_counts = [get_file_count(tuple(values), count) for values, count in totals]
    first_task_ids, num_tasks = _assign_write_tasks(
        row_counts, file_counts, spark.sparkContext.defaultParallelism
    )
    plan = [
        (values.asDict(), first_task_id, num_files, math.ceil(count / num_files))
        for (values, count), first_task_id, num_files in zip(
            totals, first_task_ids, file_counts, strict=True
        )
    ]
    plan_schema = struct(
        _planned=counts_df.schema[0].dataType,
        _first=BIGINT,
        _files=BIGINT,
        _per_file=BIGINT,
    )
    plan_df = F.broadcast(create_small_df(spark, plan, plan_schema))
    join_condition = partition_key == F.col("_planned")

    positioned_df, task_id = df, F.col("_first")
    if sum(file_counts) > len(file_counts):
        multi_file_sizes_df = sizes.join(
            plan_df.filter("_files > 1"), join_condition, "left_semi"
        )
        positioned_df = _with_cluster_position(
            df, multi_file_sizes_df, partition_by, cluster_by
        )
        task_id += F.expr("zeroifnull(_place) div _per_file")
    return (
        positioned_df.join(plan_df, join_condition, "left")
        .withColumn("_task", F.zeroifnull(task_id).cast("int"))
        .drop(*plan_schema.names, *(set(positioned_df.columns) - set(df.columns)))
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def _assign_write_tasks(
    row_counts: Sequence[int], file_counts: Sequence[int], cores: int
) -> tuple[list[int], int]:
    """Return the task ID for each partition's first file, and the total number of tasks.

    A task writes one file per partition it receives, so only single-file partitions can share one.
    """
    capacity = min(_ROWS_PER_TASK, math.ceil(sum(row_counts) / cores))
    first_task_ids = []
    num_tasks = 0
    remaining_capacity = -1
    for num_rows, num_files in zip(row_counts, file_counts, strict=True):
        if num_files > 1 or num_rows > remaining_capacity:
            num_tasks = num_tasks + num_files
            remaining_capacity = capacity if num_files == 1 else -1
        first_task_ids.append(num_tasks - num_files)
        remaining_capacity -= num_rows
    return first_task_ids, max(num_tasks, 1)


def _with_cluster_position(
    df: DataFrame,
    sizes: DataFrame,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
) -> DataFrame:
    """Add ``_place``, the row's approximate offset in its partition when sorted by clustering key.

    Cumulative counts give each key an offset range, and a hash salts its rows across that range,
    so even skewed keys are split into files of the target size. The hash includes the input
    partition ID, which also spreads duplicate rows and is deterministic across retries.
    """
    cluster_key = F.struct(*partition_by, *cluster_by).alias("_cluster")
    key_counts_df = sizes.groupBy(*partition_by, *cluster_by).agg(
        F.sum("count").alias("_length")
    )
    range_end = running_total("_length", partition_by, *cluster_by).alias("_end")
    lookup_df = materialize(key_counts_df.select(cluster_key, "_length", range_end))
    weights_df = lookup_df.select("_cluster", F.col("_length").alias("_weight"))
    joined_df = join_lookup(
        df.select("*", cluster_key), lookup_df, ["_cluster"], weigh=weights_df
    )
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), F.col("_length"))
    return joined_df.withColumn("_place", F.col("_end") - 1 - salt)
