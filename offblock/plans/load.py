"""Load lake folders into warehouse tables that store their own copy of the data."""

import dataclasses
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from offblock.schemas import BIGINT, FLIGHTS, STRING, struct
from offblock.session import run_concurrently
from offblock.sources import drifted_parquet
from offblock.sources.dataset import INPUT_SCHEMAS, Dataset
from offblock.sources.feeds import DIMENSION_FEEDS, FLIGHT_FEED
from offblock.sources.lake import Lake
from offblock.sources.tables import Table
from offblock.sources.warehouse import Warehouse

# Partition by month as well as year, since corrections and late reports affect only a few months.
FLIGHTS_TABLE = Table("flights", FLIGHTS, partition_by=("year", "month"))

# Flights loaded from the lake record their yearly source file so that a redelivery can remove them.
LINEAGE_COLUMNS = struct(file_year=BIGINT)

# Warehouse metadata key that tracks which delivery of each yearly file is loaded.
LOADED_FILES = "loaded_files"

DRIFT_REPORT = struct(
    path=STRING, column_name=STRING, stored_type=STRING, declared_type=STRING
)

DIMENSION_TABLES = {
    feed.table: Table(feed.table, feed.schema) for feed in DIMENSION_FEEDS.values()
}

SOURCE_TABLES = {FLIGHTS_TABLE.name: FLIGHTS_TABLE} | DIMENSION_TABLES


def load_table(
    warehouse: Warehouse,
    name: str,
    folder: str,
    *,
    file_format: str = "parquet",
    cluster_column: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Register a lake folder as ``<name>_external``, then reload and return table ``name``.

    The table is partitioned by ``cluster_column`` so that filters on it prune partitions.
    Flights use the ``FLIGHTS_TABLE`` partitioning unless a column other than year is given.
    ``schema`` defaults to the declared schema for ``name``, or else is inferred from the files.
    """
    _require_path(warehouse, folder)
    schema = schema or INPUT_SCHEMAS.get(name)
    if schema is None:
        schema = warehouse.spark.read.load(
            folder, file_format, recursiveFileLookup=True
        ).schema
    external_table = Table(f"{name}_external", schema)
    warehouse.define_external(external_table, folder, file_format)
    partition_columns = (cluster_column,) if cluster_column else ()
    if name == FLIGHTS_TABLE.name and cluster_column in (
        None,
        FLIGHTS_TABLE.partition_by[0],
    ):
        partition_columns = FLIGHTS_TABLE.partition_by
    table = Table(name, schema, partition_by=partition_columns)
    warehouse.replace(table, warehouse.read(external_table))
    return warehouse.read(table)


def load_lake_flights(warehouse: Warehouse, lake: Lake) -> None:
    """Overwrite the flights table from the lake and record which deliveries were loaded."""
    table = dataclasses.replace(
        FLIGHTS_TABLE, schema=StructType([*FLIGHTS, *LINEAGE_COLUMNS])
    )
    warehouse.replace(table, lake.accepted(FLIGHT_FEED))
    warehouse.save_note(LOADED_FILES, {"file_ids": lake.file_ids(FLIGHT_FEED)})


def load_with_schema_drift(
    warehouse: Warehouse, table: Table, folder: str
) -> DataFrame:
    """Overwrite a table from Parquet files with schema drift.

    Writes the schema differences to the ``<name>_schema_drift`` table and returns it.
    """
    file_schemas = drifted_parquet.file_schemas(warehouse.spark, folder)
    report_table = Table(f"{table.name}_schema_drift", DRIFT_REPORT)
    warehouse.replace(
        report_table, drifted_parquet.differences(file_schemas, table.schema)
    )
    warehouse.replace(table, drifted_parquet.read_as(file_schemas, table.schema))
    return warehouse.read(report_table)


def store_sources(
    warehouse: Warehouse, dataset: Dataset, **overrides: DataFrame
) -> None:
    """Write the already typed flight and dimension tables, applying ``overrides`` by table name."""

    def write_table(table: Table) -> None:
        warehouse.replace(table, overrides.get(table.name, dataset.table(table.name)))

    run_concurrently(
        warehouse.spark,
        [partial(write_table, table) for table in SOURCE_TABLES.values()],
    )


def register_sources(
    warehouse: Warehouse, dataset: Dataset, names: Iterable[str] = tuple(SOURCE_TABLES)
) -> None:
    """Register already typed flights and dimensions as external tables, without copying data."""

    def register_table(name: str) -> None:
        _require_path(warehouse, dataset.path(name))
        warehouse.define_external(
            Table(name, SOURCE_TABLES[name].schema), dataset.path(name)
        )

    run_concurrently(warehouse.spark, [partial(register_table, name) for name in names])


def _require_path(warehouse: Warehouse, path: str) -> None:
    """Raise if ``path`` does not exist, since a typo would otherwise produce an empty table."""
    if not warehouse.storage.exists(path):
        raise FileNotFoundError(f"there is nothing at {path}")
