"""Propagate redelivered yearly files to the lake, the flights table and the fact table."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.joins import join_lookup
from offblock.plans.fact import FACT, Months, in_months
from offblock.plans.ingest import load_deliveries
from offblock.plans.load import LOADED_FILES
from offblock.plans.refresh import collect_months, refresh_months
from offblock.schemas import FLIGHT_KEY
from offblock.sources.feeds import FLIGHT_FEED, label_to_year
from offblock.sources.lake import Lake
from offblock.sources.landing import LANDED, Delivery, LandingZone
from offblock.sources.scratch import materialize
from offblock.sources.tables import Partition, Table
from offblock.sources.warehouse import Warehouse

_DATE_COLUMNS = ("year", "month", "dayofmonth")


def propagate(
    lake: Lake,
    warehouse: Warehouse,
    landing: LandingZone,
    deliveries: Sequence[Delivery],
) -> Months:
    """Sync the lake and warehouse with ``deliveries`` and return the affected months.

    The lake and warehouse each track the delivery loaded for each year, so only changed years are
    reprocessed. Affected months are checkpointed before any flights are deleted, so a retry after
    a failure still refreshes months that appeared only in the old file.
    """
    table = warehouse.require("flights")
    checkpoint = warehouse.note(LOADED_FILES)
    if "file_year" not in table.schema.names:
        raise LookupError(
            "the flights do not tell their files; load them with load_lake_flights"
        )
    warehouse_ids = checkpoint.get("file_ids", {})
    lake_ids = lake.file_ids(FLIGHT_FEED)
    pending = [
        d
        for d in deliveries
        if d.status == LANDED and warehouse_ids.get(d.label) != d.file_id
    ]
    if not pending:
        return set()
    load_deliveries(
        lake, landing, [d for d in pending if lake_ids.get(d.label) != d.file_id]
    )

    years = [label_to_year(delivery.label) for delivery in pending]
    old_flights, new_flights = (
        df.filter(F.col("file_year").isin(years))
        for df in (warehouse.read(table), lake.accepted(FLIGHT_FEED))
    )
    dates = materialize(
        old_flights.select(*_DATE_COLUMNS)
        .union(new_flights.select(*_DATE_COLUMNS))
        .distinct()
    )
    months = collect_months(dates)
    months |= {
        month and datetime.date.fromisoformat(month)
        for month in checkpoint.get("months", [])
    }
    iso_months = [month and month.isoformat() for month in months]
    warehouse.save_note(LOADED_FILES, {"file_ids": warehouse_ids, "months": iso_months})

    _replace_flights(warehouse, table, years, new_flights, table.partitions_of(dates))
    refresh_months(warehouse, months)
    warehouse.save_note(
        LOADED_FILES,
        {"file_ids": warehouse_ids | {d.label: d.file_id for d in pending}},
    )
    return months


def propagate_and_report(
    lake: Lake,
    warehouse: Warehouse,
    landing: LandingZone,
    deliveries: Sequence[Delivery],
) -> DataFrame:
    """Run ``propagate`` and return before/after control totals for every fact table month."""

    def compute_monthly_totals(suffix: str) -> DataFrame:
        row_count = F.count("*").alias(f"rows_{suffix}")
        delay_sum = F.sum("arrdelay_filled").alias(f"arrdelay_sum_{suffix}")
        return warehouse.read(FACT).groupBy("month_start").agg(row_count, delay_sum)

    warehouse.require(FACT.name)
    totals_before = materialize(compute_monthly_totals("before"))
    is_affected = in_months(propagate(lake, warehouse, landing, deliveries)).alias(
        "touched"
    )
    metric_columns = (
        "rows_before",
        "rows_after",
        "arrdelay_sum_before",
        "arrdelay_sum_after",
    )
    return (
        totals_before.unionByName(
            compute_monthly_totals("after"), allowMissingColumns=True
        )
        .groupBy("month_start")
        .agg(
            is_affected,
            *(F.zeroifnull(F.sum(name)).alias(name) for name in metric_columns),
        )
    )


def _replace_flights(
    warehouse: Warehouse,
    table: Table,
    years: list[int],
    new_flights: DataFrame,
    partitions: list[Partition],
) -> None:
    """Replace these file years' flights with ``new_flights``. Corrections take precedence."""
    should_retain = F.col("file_year").isNull() | ~F.col("file_year").isin(years)
    retained = warehouse.read(table).filter(table.within(partitions) & should_retain)
    if "correction_id" in retained.columns:
        corrected_keys = retained.filter("correction_id IS NOT NULL").select(
            *FLIGHT_KEY
        )
        new_flights = join_lookup(
            new_flights, materialize(corrected_keys), FLIGHT_KEY, "left_anti"
        )
    warehouse.rewrite_partitions(
        table, retained.unionByName(new_flights, allowMissingColumns=True), partitions
    )
