"""Entry points that run each batch job on a directory of input tables.

Each call uses a new lake or warehouse under the cluster's shared scratch directory and returns
the job's output.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.plans import (
    backfill,
    catalogue,
    corrections,
    elt,
    ingest,
    load,
    redelivery,
    refresh,
    staging,
)
from offblock.plans.fact import FACT, ROLES, drop_partition_column, rebuild_fact
from offblock.plans.sandbox import fact_warehouse, create_source_warehouse
from offblock.schemas import FLIGHT_COLUMNS
from offblock.session import run_concurrently
from offblock.sources import csv_lines, manifest
from offblock.sources.dataset import Dataset
from offblock.sources.feeds import DIMENSION_FEEDS, FLIGHT_FEED, Feed
from offblock.sources.lake import Lake
from offblock.sources.landing import TableLandingZone
from offblock.sources.scratch import materialize
from offblock.sources.warehouse import Warehouse


def manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the catalogue, with one row per file listed in a readable manifest."""
    warehouse = Warehouse.scratch(spark)
    catalogue.publish_catalogue(warehouse, Dataset(spark, data_dir).table("manifests"))
    return warehouse.read(catalogue.CATALOGUE)


def manifest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each manifest as usable, invalid JSON, or missing its file list."""
    return manifest.check_health(Dataset(spark, data_dir).table("manifests"))


def manifest_download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each required file's URL and lake paths, flagging files missing from a manifest."""
    return manifest.build_download_plan(Dataset(spark, data_dir).table("manifests"))


def manifest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files added, removed or replaced between successive manifests to find loads to rerun."""
    return manifest.diff_manifests(Dataset(spark, data_dir).table("manifests"))


def parse_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw flight line by its file's header into typed columns or a reject reason."""
    dataset = Dataset(spark, data_dir)
    lines = csv_lines.decode(
        dataset.table("flight_lines").filter("length(line) > 0"), FLIGHT_FEED
    )
    files = dataset.table("landed_files").select("file_id", "header_line")
    parsed = csv_lines.parse(lines, files, FLIGHT_FEED, on=["file_id"])
    return parsed.select(
        "line_id", "file_id", "reject_reason", "bad_column", *FLIGHT_COLUMNS
    )


def _build_flight_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    ingest.ingest_years(lake, TableLandingZone(Dataset(spark, data_dir)))
    return lake


def ingest_yearly_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the yearly files in the latest manifest and return the accepted, typed flights."""
    return _build_flight_lake(spark, data_dir).accepted(FLIGHT_FEED)


def quarantined_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines quarantined by the yearly ingest, with source file and reject reason."""
    return _build_flight_lake(spark, data_dir).quarantine(FLIGHT_FEED)


def rerun_year_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each year's first delivery, then overwrite the years that were redelivered."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    histories = backfill.delivery_histories(dataset.table("landed_files"))
    ingest.load_deliveries(
        lake, TableLandingZone(dataset), [history.first for history in histories]
    )
    return backfill.rerun_redelivered(lake, TableLandingZone(dataset), histories)


def propagate_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate redelivered years to the fact table and return monthly before/after metrics."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    landing = TableLandingZone(dataset)
    histories = backfill.delivery_histories(dataset.table("landed_files"))
    ingest.load_deliveries(lake, landing, [history.first for history in histories])
    load.load_lake_flights(warehouse, lake)
    load.register_sources(warehouse, dataset, load.DIMENSION_TABLES)
    rebuild_fact(warehouse)
    return redelivery.propagate_and_report(
        lake, warehouse, landing, [h.last for h in histories]
    )


def _ingest_dimension(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    landing = TableLandingZone(Dataset(spark, data_dir))
    return ingest.ingest_dimension(Lake.scratch(spark), landing, label)


def ingest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the airports file in the latest manifest and return the typed rows."""
    return _ingest_dimension(spark, data_dir, "airports.csv")


def ingest_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the carriers file in the latest manifest and return its rows."""
    return _ingest_dimension(spark, data_dir, "carriers.csv")


def ingest_plane_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ragged aircraft CSV in the latest manifest and return its rows."""
    return _ingest_dimension(spark, data_dir, "plane-data.csv")


def keep_undeclared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's undeclared column values when dimensions declare only what facts need."""
    lake = Lake.scratch(spark)
    landing = TableLandingZone(Dataset(spark, data_dir))
    roles_by_table = {role.table: role for role in ROLES}
    jobs = [partial(ingest.ingest_years, lake, landing)]
    feed_keys = [(FLIGHT_FEED, "tailnum")]
    for label, full_feed in DIMENSION_FEEDS.items():
        role = roles_by_table[full_feed.table]
        feed = full_feed.declaring([role.table_key, *role.details])
        jobs.append(partial(ingest.ingest_dimension, lake, landing, label, feed=feed))
        feed_keys.append((feed, role.table_key))
    run_concurrently(spark, jobs)
    undeclared_dfs = (
        lake.with_undeclared(feed).selectExpr(
            "label", f"{key} AS row_key", "inline(undeclared)"
        )
        for feed, key in feed_keys
    )
    combined = reduce(DataFrame.union, undeclared_dfs)
    return combined.select("label", "column_no", "column_name", "row_key", "value")


def elt_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ELT from landed CSV lines to the fact table and return monthly metrics."""
    warehouse = Warehouse.scratch(spark)
    fact = elt.run_elt(
        spark,
        TableLandingZone(Dataset(spark, data_dir)),
        Lake.scratch(spark).root,
        warehouse.database,
        run_id="initial",
        warehouse_folder=warehouse.location,
    )
    return elt.monthly_coverage(fact)


def _load_through_lake(
    dataset: Dataset,
    lake: Lake,
    warehouse: Warehouse,
    feed: Feed,
    cluster_column: str | None = None,
) -> DataFrame:
    folder = lake.typed_folder(feed)
    dataset.table(feed.table).write.parquet(folder)
    return load.load_table(warehouse, feed.table, folder, cluster_column=cluster_column)


def load_flights_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flights from the lake into a warehouse table clustered by year and return it."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    return _load_through_lake(
        dataset, lake, warehouse, FLIGHT_FEED, cluster_column="year"
    )


def load_dimension_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airports, carriers and aircraft tables from the lake and return their union."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)

    def load_dimension(feed: Feed) -> DataFrame:
        table = _load_through_lake(dataset, lake, warehouse, feed)
        return table.select(F.lit(feed.table).alias("table_name"), "*")

    tables = run_concurrently(
        spark, [partial(load_dimension, feed) for feed in DIMENSION_FEEDS.values()]
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def stage_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the staging view, which adds a date and status labels to each flight."""
    return staging.publish_staging_view(create_source_warehouse(spark, data_dir))


def impossible_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights with invalid calendar dates, which would fail a strict build."""
    warehouse = create_source_warehouse(spark, data_dir)
    staging.publish_staging_view(warehouse)
    return warehouse.table(staging.IMPOSSIBLE_DATES_VIEW)


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the 39-column fact table."""
    return drop_partition_column(fact_warehouse(spark, data_dir).read(FACT))


def build_fact_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the fact table for a test run limited to 100 flights."""
    return drop_partition_column(
        fact_warehouse(spark, data_dir, test_run=True).read(FACT)
    )


def upsert_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all corrections into the flights table and return the merged table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(load.FLIGHTS_TABLE, dataset.table("flights"))
    corrections.merge_corrections(warehouse, dataset.table("flight_corrections"))
    return warehouse.table("flights").selectExpr(
        *FLIGHT_COLUMNS, "correction_id", "coalesce(change_kind, 'kept') AS change_kind"
    )


def refresh_fact_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fact partitions with corrections and return monthly before/after metrics."""
    warehouse = fact_warehouse(spark, data_dir)
    latest_corrections = materialize(
        corrections.get_latest_corrections(
            Dataset(spark, data_dir).table("flight_corrections")
        )
    )
    apply_latest = partial(corrections.apply_winners, winning=latest_corrections)
    return refresh.refresh_and_report(
        warehouse, refresh.collect_months(latest_corrections), amend=apply_latest
    )


def refresh_fact_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed airports snapshot and return its changes with before/after fact counts."""
    warehouse, new_airports = run_concurrently(
        spark,
        [partial(job, spark, data_dir) for job in (fact_warehouse, ingest_airports)],
    )
    return refresh.refresh_airports(warehouse, new_airports)
