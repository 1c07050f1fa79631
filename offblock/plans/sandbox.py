"""Temporary warehouses over a directory of input tables, for running a job standalone."""

from pyspark.sql import SparkSession

from offblock.plans.fact import rebuild_fact
from offblock.plans.load import register_sources
from offblock.sources.dataset import Dataset
from offblock.sources.warehouse import Warehouse


def create_source_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the typed tables in ``data_dir`` registered as sources."""
    warehouse = Warehouse.scratch(spark)
    register_sources(warehouse, Dataset(spark, data_dir))
    return warehouse


def fact_warehouse(
    spark: SparkSession, data_dir: str, *, test_run: bool = False
) -> Warehouse:
    """Run ``create_source_warehouse``, then build the staging view and fact table in it."""
    warehouse = create_source_warehouse(spark, data_dir)
    rebuild_fact(warehouse, test_run=test_run)
    return warehouse
