"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
import json
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from offblock import schemas
from offblock.analytics import dashboard
from offblock.models import risk
from offblock.plans import (
    backfill,
    compaction,
    elt,
    fact,
    ingest,
    load,
    planned,
    redelivery,
    refresh,
)
from offblock.quality.dictionary import build_data_dictionary
from offblock.registry import ANALYSES, QUERIES
from offblock.sources import manifest
from offblock.sources.dataset import Dataset
from offblock.sources.feeds import DIMENSION_FEEDS
from offblock.sources.lake import Lake
from offblock.sources.landing import DownloadFolder, TableLandingZone, LandingZone
from offblock.sources.warehouse import Warehouse
from offblock.streaming import appends, arrivals, boards

STREAM_JOBS = {
    "fact": appends.grow_fact,
    "departures": boards.track_departures,
    "aircraft": boards.track_aircraft,
    "corrections": boards.track_corrections,
}


def _create_landing_source(spark: SparkSession, options: Namespace) -> LandingZone:
    if options.downloads:
        return DownloadFolder(spark, options.downloads)
    if options.manifest:
        manifest_df = manifest.read_manifest_file(spark, options.manifest)
        return DownloadFolder.as_planned(manifest_df, options.lake)
    return TableLandingZone(Dataset(spark, options.tables))


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, options.database, options.warehouse)
    warehouse.attach_tables()
    return warehouse


def _read(warehouse: Warehouse, table_name: str) -> DataFrame:
    return warehouse.read(warehouse.require(table_name, only_reading=True))


def plan_downloads(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the download URL and lake paths of each requested file in a manifest."""
    manifest_df = manifest.read_manifest_file(spark, options.manifest)
    return manifest.build_download_plan(
        manifest_df, options.years, options.url_prefix
    ).drop("manifest_id")


def ingest_planned(spark: SparkSession, options: Namespace) -> DataFrame:
    """Turn the files that lie where plan-downloads says into Parquet, and account for each line."""
    manifest_df = manifest.read_manifest_file(spark, options.manifest)
    return planned.ingest_planned(manifest_df, Lake(spark, options.lake))


def run_all(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the ELT pipeline from landed files to the fact table; reuse a run id to resume."""
    facts = elt.run_elt(
        spark,
        _create_landing_source(spark, options),
        options.lake,
        options.database,
        run_id=options.run_id,
        warehouse_folder=options.warehouse,
        years=options.years,
        test_run=options.test_run,
        strict=options.strict,
    )
    return elt.monthly_coverage(facts).orderBy("month_start")


def ingest_flights(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill years that are missing from the lake or whose file was redelivered."""
    lake = Lake(spark, options.lake)
    landing = _create_landing_source(spark, options)
    report = backfill.backfill(lake, landing, options.years, strict=options.strict)
    return report.orderBy("file_year")


def ingest_list(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the lake's airport, carrier or aircraft dimension and list the rejected lines."""
    lake = Lake(spark, options.lake)
    ingest.ingest_dimension(
        lake,
        _create_landing_source(spark, options),
        options.label,
        strict=options.strict,
    )
    return lake.quarantine(DIMENSION_FEEDS[options.label])


def undeclared_columns(spark: SparkSession, options: Namespace) -> DataFrame:
    """List columns in ingested files that are not in the declared schema."""
    return ingest.undeclared_columns_report(Lake(spark, options.lake))


def load_table(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a warehouse table from all files in a lake directory."""
    load.load_table(
        _warehouse(spark, options),
        options.table,
        options.folder,
        file_format=options.format,
        cluster_column=options.cluster_column,
    )


def load_drifted(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the flights table from Parquet files with schema drift and report the drift."""
    return load.load_with_schema_drift(
        _warehouse(spark, options), load.FLIGHTS_TABLE, options.folder
    )


def build_fact(spark: SparkSession, options: Namespace) -> None:
    """Publish the staging view and rebuild the fact table from the warehouse's source tables."""
    fact.rebuild_fact(
        _warehouse(spark, options), test_run=options.test_run, strict=options.strict
    )


def apply_corrections(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge Parquet correction files into the flights table and refresh the affected months."""
    corrections = spark.read.schema(schemas.FLIGHT_CORRECTIONS).parquet(options.folder)
    report = refresh.apply_corrections(_warehouse(spark, options), corrections)
    return report.filter("rewritten").orderBy("month_start")


def apply_redeliveries(spark: SparkSession, options: Namespace) -> DataFrame:
    """Propagate new and redelivered yearly files to the lake, flights table and fact table."""
    lake = Lake(spark, options.lake)
    landing = _create_landing_source(spark, options)
    current_deliveries = ingest.resolve_years(landing, options.years)
    report = redelivery.propagate_and_report(
        lake, _warehouse(spark, options), landing, current_deliveries
    )
    return report.filter("touched").orderBy("month_start")


def refresh_airports(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the fact table from the lake's airport dimension and list the changed codes."""
    airports = Lake(spark, options.lake).accepted(DIMENSION_FEEDS["airports.csv"])
    if airports.isEmpty():
        raise LookupError(f"{options.lake} holds no airports; ingest them first")
    return refresh.refresh_airports(_warehouse(spark, options), airports)


def recluster(spark: SparkSession, options: Namespace) -> DataFrame:
    """Recluster the fact table and compact its small files."""
    warehouse = _warehouse(spark, options)
    before = compaction.recluster(
        warehouse, options.months, options.target_mib * 1024 * 1024
    )
    return compaction.recluster_report(warehouse, before).orderBy("month_start")


def publish_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the dashboard's summary tables from the stored fact table."""
    dashboard.publish(_warehouse(spark, options))


def describe(spark: SparkSession, options: Namespace) -> DataFrame:
    """List every column of the warehouse's tables and views, with descriptions and null stats."""
    return build_data_dictionary(_warehouse(spark, options))


def analyse(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one named audit or analysis on the warehouse's tables."""
    warehouse = _warehouse(spark, options)
    analysis = ANALYSES[options.name]
    table_names = (
        inspect.signature(analysis).parameters.keys() & load.SOURCE_TABLES.keys()
    )
    return analysis(**{name: _read(warehouse, name) for name in table_names})


def stream(spark: SparkSession, options: Namespace) -> None:
    """Update a warehouse table by streaming the Parquet files that land in a directory."""
    warehouse = _warehouse(spark, options)
    schema = (
        schemas.FLIGHT_CORRECTIONS if options.job == "corrections" else schemas.FLIGHTS
    )
    stream_df = arrivals.read_parquet_stream(spark, options.inbox, schema)
    arrivals.run(
        STREAM_JOBS[options.job](stream_df, warehouse), options.progress, options.every
    )


def stream_lines(spark: SparkSession, options: Namespace) -> None:
    """Parse raw flight lines as they land in a directory and append them to the lake."""
    lines = arrivals.read_parquet_stream(spark, options.inbox, schemas.BINARY_LINES)
    files = Dataset(spark, options.tables).table("landed_files")
    arrivals.run(
        appends.ingest_lines(lines, files, options.lake),
        options.progress,
        options.every,
    )


def train(spark: SparkSession, options: Namespace) -> None:
    """Train and save a risk model on the warehouse's flights and print its holdout metrics."""
    flights = _read(_warehouse(spark, options), "flights")
    is_holdout = flights["year"] >= options.held_out_from
    model = risk.train(
        flights.filter(~is_holdout), risk.TARGETS[options.target], options.model
    )
    print(json.dumps(model.evaluate(flights.filter(is_holdout)), indent=2))


def score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score a Parquet directory of scheduled flights with a saved risk model."""
    flights = spark.read.schema(schemas.FLIGHTS).parquet(options.folder)
    return risk.RiskModel.load(spark, options.model).score(flights)


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one named job, audit or analysis on a directory of input tables."""
    return QUERIES[options.name](spark, options.tables)
