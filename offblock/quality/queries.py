"""Entry points that run each data quality check on a directory of input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offblock.plans.fact import FACT, rebuild_fact
from offblock.plans.load import store_sources
from offblock.plans.sandbox import fact_warehouse
from offblock.plans.staging import IMPOSSIBLE_DATES_VIEW
from offblock.quality import completeness, dictionary, dimensions, files, flights
from offblock.schemas import FLIGHT_KEY
from offblock.session import run_concurrently
from offblock.sources.dataset import Dataset, read_flights
from offblock.sources.warehouse import Warehouse


def verify_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each download's size and checksum against the latest manifest."""
    dataset = Dataset(spark, data_dir)
    return files.verify_downloads(
        dataset.table("landed_files"), dataset.table("manifests")
    )


def validate_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each yearly file would pass a strict load, with counts of each issue."""
    dataset = Dataset(spark, data_dir)
    return files.validate(dataset.table("landed_files"), dataset.table("flight_lines"))


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each yearly file's column types and flag schema drift between files."""
    dataset = Dataset(spark, data_dir)
    return files.infer_column_types(
        dataset.table("landed_files"), dataset.table("flight_lines")
    )


def flight_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and range of every flight column by year."""
    return flights.column_profile(read_flights(spark, data_dir))


def flight_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of quarantined flights with the validation rules they violate."""
    warehouse = Warehouse.scratch(spark)
    flights.screen(warehouse, read_flights(spark, data_dir))
    return warehouse.read(flights.QUARANTINE).select(*FLIGHT_KEY, "broken_rules")


def duplicate_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight keys that appear more than once."""
    return flights.repeated_keys(read_flights(spark, data_dir))


def carrier_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a carrier reported under half its baseline flight count."""
    return completeness.reporting_gaps(read_flights(spark, data_dir))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the values that pending corrections would change, fill or set to null."""
    dataset = Dataset(spark, data_dir)
    return completeness.count_column_changes(
        dataset.table("flights"), dataset.table("flight_corrections")
    )


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's reported distances with its great-circle distance."""
    dataset = Dataset(spark, data_dir)
    return flights.distance_check(dataset.table("flights"), dataset.table("airports"))


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport, carrier and aircraft join keys that cause missing attributes or fan-out."""
    return dimensions.audit_join_keys(Dataset(spark, data_dir).table)


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with its source by month, reporting fan-out and filled nulls."""
    warehouse = fact_warehouse(spark, data_dir)
    return dimensions.reconcile(warehouse.read(FACT), warehouse.table)


def reopen_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a warehouse, reopen it from its location alone and return its data dictionary."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_sources(warehouse, dataset)
    validate_flights = partial(flights.screen, warehouse, warehouse.table("flights"))
    run_concurrently(spark, [partial(rebuild_fact, warehouse), validate_flights])
    reopened = Warehouse.reopen(spark, warehouse.location)
    data_dictionary = dictionary.build_data_dictionary(
        reopened, without=[IMPOSSIBLE_DATES_VIEW]
    )
    return data_dictionary.replace(FACT.name, "fact", "object_name")
