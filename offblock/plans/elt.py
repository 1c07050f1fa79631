"""Resumable end-to-end ELT job, from delivered files to the fact table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.outcomes import is_cancelled, is_completed, mean
from offblock.plans.fact import FACT, rebuild_fact
from offblock.plans.ingest import ingest_dimension, ingest_years
from offblock.plans.load import load_lake_flights, load_table
from offblock.session import run_concurrently
from offblock.sources.feeds import DIMENSION_FEEDS, FLIGHT_FEED, YEARS, Feed
from offblock.sources.lake import Lake
from offblock.sources.landing import LandingZone
from offblock.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunCheckpoint:
    """Tracks a run's completed stages. State is stored in the lake to survive process restarts."""

    lake: Lake
    run_id: str

    def once(self, stage: str, settings: dict, run_stage: Callable[[], object]) -> None:
        """Run a stage unless this run has already completed it with the same settings."""
        path = self.lake.progress_path(f"elt/{stage}")
        completion_record = {"run_id": self.run_id, **settings}
        if self.lake.storage.read_record(path) != completion_record:
            self.lake.storage.write_record(path, {})
            run_stage()
            self.lake.storage.write_record(path, completion_record)


def run_elt(
    spark: SparkSession,
    landing: LandingZone,
    lake_folder: str,
    database: str,
    *,
    run_id: str,
    warehouse_folder: str | None = None,
    years: Sequence[int] = YEARS,
    test_run: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Ingest and load the four feeds, publish the staging view, and build and return the fact table.

    Rerunning with the same ``run_id`` resumes at the first incomplete stage, while a new
    ``run_id`` reruns every stage. The feeds are independent and are processed concurrently.
    """
    lake = Lake(spark, lake_folder)
    warehouse = Warehouse(spark, database, warehouse_folder)
    warehouse.attach_tables()
    checkpoint = RunCheckpoint(lake, run_id)
    ingest_settings = {"years": list(years), "strict": strict}
    load_settings = ingest_settings | {"warehouse": warehouse.location}

    def load_feed(feed: Feed) -> None:
        if feed is FLIGHT_FEED:
            load_lake_flights(warehouse, lake)
        else:
            lake.storage.make_folder(lake.typed_folder(feed))
            load_table(warehouse, feed.table, lake.typed_folder(feed))

    def ingest_and_load(feed: Feed, ingest: Callable[[], object]) -> None:
        checkpoint.once(f"ingest_{feed.table}", ingest_settings, ingest)
        checkpoint.once(f"load_{feed.table}", load_settings, partial(load_feed, feed))
        warehouse.require(feed.table)

    flights_ingest = partial(ingest_years, lake, landing, years, strict=strict)
    feed_jobs = [partial(ingest_and_load, FLIGHT_FEED, flights_ingest)]
    for label, feed in DIMENSION_FEEDS.items():
        dimension_ingest = partial(
            ingest_dimension, lake, landing, label, strict=strict
        )
        feed_jobs.append(partial(ingest_and_load, feed, dimension_ingest))
    run_concurrently(spark, feed_jobs)

    flags = {"test_run": test_run, "strict": strict}
    checkpoint.once(
        "build_fact", load_settings | flags, partial(rebuild_fact, warehouse, **flags)
    )
    warehouse.require(FACT.name)
    return warehouse.read(FACT)


def monthly_coverage(fact: DataFrame) -> DataFrame:
    """Return monthly metrics for checking a run, including row and dimension match counts."""
    return fact.groupBy("month_start").agg(
        F.count("*").alias("fact_rows"),
        F.count_if(is_cancelled()).alias("cancelled_rows"),
        F.count("origin_airport_name").alias("with_origin"),
        F.count("dest_airport_name").alias("with_dest"),
        F.count("carrier_description").alias("with_carrier"),
        F.count("plane_type").alias("with_plane"),
        mean("arrdelay_filled", among=is_completed()).alias("avg_arr_delay"),
    )
