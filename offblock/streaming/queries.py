"""Entry points that run each streaming job on a directory of input tables.

Each function replays a full table through a new job, which stops and restarts between input
batches, and returns the table that the job maintains.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offblock.plans import load, refresh
from offblock.plans.corrections import merge_corrections
from offblock.plans.fact import FACT, drop_partition_column, rebuild_fact
from offblock.plans.queries import ingest_airports
from offblock.schemas import FLIGHT_COLUMNS
from offblock.sources.dataset import Dataset
from offblock.sources.lake import ACCEPTED
from offblock.sources.scratch import new_scratch_path
from offblock.sources.warehouse import Warehouse
from offblock.streaming import appends, boards
from offblock.streaming.arrivals import Job, replay


def _replay(spark: SparkSession, data_dir: str, table: str, job: Job) -> None:
    replay(
        Dataset(spark, data_dir).table(table), job, new_scratch_path(spark, "stream")
    )


def stream_ingest_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse streamed flight lines into the lake and return the accepted records."""
    lake_path = new_scratch_path(spark, "lake")
    files_df = Dataset(spark, data_dir).table("landed_files")
    job = partial(appends.ingest_lines, landed_files=files_df, folder=lake_path)
    _replay(spark, data_dir, "flight_lines", job)
    return appends.read_ingested(spark, lake_path, ACCEPTED).select(
        "file_id", *FLIGHT_COLUMNS
    )


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed flights to the fact table and return it."""
    warehouse = Warehouse.scratch(spark)
    load.register_sources(warehouse, Dataset(spark, data_dir), load.DIMENSION_TABLES)
    _replay(spark, data_dir, "flights", partial(appends.grow_fact, warehouse=warehouse))
    return drop_partition_column(warehouse.read(FACT))


def maintain_live_warehouse(
    spark: SparkSession, data_dir: str, live_from: int = 2007
) -> DataFrame:
    """Return the fact table after applying streamed flights, corrections and airport updates."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    flights_df = dataset.table("flights")
    is_historical = f"(year < {live_from}) IS TRUE"
    load.store_sources(warehouse, dataset, flights=flights_df.filter(is_historical))
    rebuild_fact(warehouse)
    append_job = partial(appends.grow_fact, warehouse=warehouse)
    replay(
        flights_df.filter(f"NOT {is_historical}"),
        append_job,
        new_scratch_path(spark, "stream"),
    )
    latest_corrections_df = merge_corrections(
        warehouse, dataset.table("flight_corrections")
    )
    refresh.refresh_months(warehouse, refresh.collect_months(latest_corrections_df))
    refresh.refresh_airports(
        warehouse, ingest_airports(spark, data_dir), count_facts=False
    )
    return drop_partition_column(warehouse.read(FACT))


def stream_origin_daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed flights into daily departures, delays and cancellations per origin."""
    warehouse = Warehouse.scratch(spark)
    _replay(
        spark,
        data_dir,
        "flights",
        partial(boards.track_departures, warehouse=warehouse),
    )
    return warehouse.read(boards.DEPARTURE_BOARD)


def stream_aircraft_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's running totals and last known airport."""
    warehouse = Warehouse.scratch(spark)
    _replay(
        spark, data_dir, "flights", partial(boards.track_aircraft, warehouse=warehouse)
    )
    return warehouse.read(boards.AIRCRAFT_STATE)


def stream_latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest correction per flight, handling duplicate and out-of-order records."""
    warehouse = Warehouse.scratch(spark)
    job = partial(boards.track_corrections, warehouse=warehouse)
    _replay(spark, data_dir, "flight_corrections", job)
    return warehouse.read(boards.LATEST_CORRECTIONS)
