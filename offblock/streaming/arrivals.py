"""Stream new files from a directory, process the backlog, and backfill jobs from history."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from offblock.sources.storage import Storage

# A job takes a streaming DataFrame and returns one writer per sink.
Job = Callable[[DataFrame], Sequence[DataStreamWriter]]

# Historical data is split into chunks of contiguous rows so that each delivery spans few months.
_MAX_CHUNK_ROWS = 50_000


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Read Parquet files arriving under ``folder`` as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .parquet(folder)
    )


def run(
    writers: Sequence[DataStreamWriter], checkpoint_dir: str, every: str | None = None
) -> None:
    """Run a job's streaming queries, resuming from the shared ``checkpoint_dir``.

    The queries process all available data and then stop, unless ``every`` sets a processing-time
    trigger interval. If one query fails, all are stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with ExitStack() as cleanup:
        queries = []
        for index, writer in enumerate(writers):
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{checkpoint_dir}/{index}"
            )
            queries.append(checkpointed_writer.trigger(**trigger).start())
            cleanup.callback(queries[-1].stop)
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(timeout=1)
            ]


def replay(history: DataFrame, job: Job, folder: str, deliveries: int = 2) -> None:
    """Backfill a new job by replaying an existing table as several file deliveries.

    Deliveries land in ``<folder>/inbox`` one at a time. The job stops after each and resumes from
    its checkpoint in ``<folder>/progress``, so it can later process live files from the same path.
    """
    spark = history.sparkSession
    storage = Storage(spark)
    staging_dir = f"{folder}/outbox"
    input_dir = f"{folder}/inbox"
    row_count = history.count()
    rows_per_task = row_count // spark.sparkContext.defaultParallelism
    chunk_size = min(max(rows_per_task // deliveries, 1), _MAX_CHUNK_ROWS)
    # Write one file per chunk and assign files to deliveries round-robin, so no task has to sort.
    history.write.options(maxRecordsPerFile=chunk_size, compression="zstd").parquet(
        staging_dir
    )
    files = storage.names(staging_dir) if row_count else []
    storage.make_folder(input_dir)
    for index in range(deliveries):
        for name in files[index::deliveries]:
            storage.move(
                f"{staging_dir}/{name}", f"{input_dir}/delivery-{index}-{name}"
            )
        run(
            job(read_parquet_stream(spark, input_dir, history.schema)),
            f"{folder}/progress",
        )
