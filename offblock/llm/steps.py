"""Checkpoint long jobs by materializing each step as a table in the shared folder.

Losing an executor then requires recomputing at most part of the current step, and shuffle files
from completed steps can be removed from executor disks.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from offblock.sources.scratch import new_scratch_path, get_shared_folder
from offblock.sources.storage import Storage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back. The table is not cleaned up."""
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "step")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            folder, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the context exits."""
    spark = rows.sparkSession
    with Storage(spark).working_folder(get_shared_folder(spark)) as folder:
        yield materialize(rows, folder)
