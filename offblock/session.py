"""SparkSession creation and session utilities."""

import sys
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# These settings only affect performance and housekeeping, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which codegen easily emits for wide flight rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Skip the job that lists every partition after each write to collect statistics we never use.
    "spark.sql.hive.gatherFastStats": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("offblock")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def start_local_session(
    cores: int, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, tuned for files that are cheap to list and open."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # With one session per process, tasks can reuse the code compiled during planning.
        "spark.sql.artifact.isolation.enabled": "false",
        # Without its native library, Hadoop spawns a chmod process for every file and folder.
        "spark.driver.defaultJavaOptions": (
            "-Djdk.lang.Process.launchMechanism=VFORK -XX:+UseParallelGC -XX:MetaspaceSize=256m"
        ),
    }
    return start_session(f"local[{cores}]", local_settings | (settings or {}))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
