"""Refresh the fact table incrementally by rebuilding only the changed month partitions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.dates import flight_date, month_start
from offblock.functions.outcomes import is_cancelled
from offblock.operators.joins import join_lookup
from offblock.plans.corrections import merge_corrections
from offblock.plans.fact import (
    FACT,
    ORIGIN,
    Months,
    build_clustered_fact,
    estimate_fact_counts,
    filter_flights_by_months,
    in_months,
    month_partitions,
)
from offblock.plans.load import DIMENSION_TABLES
from offblock.plans.staging import stage_flights
from offblock.sources.scratch import materialize
from offblock.sources.tables import ClusteredRows
from offblock.sources.warehouse import Warehouse


def collect_months(flights: DataFrame, date_column: str | None = None) -> Months:
    """Collect the distinct flight months to the driver. The calendar bounds the result size.

    If given, ``date_column`` is used instead of the year, month and day columns.
    """
    month_starts = flights.select(month_start(date_column or flight_date()))
    return {month for (month,) in month_starts.distinct().collect()}


def refresh_months(
    warehouse: Warehouse,
    months: Months,
    amend: Callable[[DataFrame], DataFrame] | None = None,
    sizes: DataFrame | None = None,
    **dimension_overrides: DataFrame,
) -> None:
    """Rebuild the fact partitions for ``months``, leaving other partitions' files untouched.

    ``amend`` optionally transforms those months' flights before staging. ``dimension_overrides``
    are read instead of the warehouse tables of the same names. To save a scan of the flights, pass
    an ``estimate_fact_counts`` result covering at least these months as ``sizes``.
    """

    def read_table(name: str) -> DataFrame:
        return (
            dimension_overrides[name]
            if name in dimension_overrides
            else warehouse.table(name)
        )

    flights_table = warehouse.open("flights")
    flights = filter_flights_by_months(
        warehouse.table("flights"),
        months,
        flights_table.partition_by if flights_table else (),
    )
    staged = stage_flights(amend(flights) if amend else flights)
    sizes = (
        estimate_fact_counts(staged, read_table)
        if sizes is None
        else sizes.filter(in_months(months))
    )
    fact = build_clustered_fact(staged, read_table, sizes)
    warehouse.overwrite_partitions(FACT, ClusteredRows(fact), month_partitions(months))


def refresh_and_report(warehouse: Warehouse, months: Months, **options) -> DataFrame:
    """Run ``refresh_months`` and return before/after control totals for every fact table month."""
    warehouse.require(FACT.name)
    counts_before = materialize(
        warehouse.read(FACT).groupBy(F.col("month_start").alias("month")).count()
    )
    refresh_months(warehouse, months, **options)
    return (
        warehouse.read(FACT)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_if(is_cancelled()).alias("cancelled_after"),
            F.sum("arrdelay_filled").alias("arrdelay_sum_after"),
        )
        .join(counts_before, F.expr("month_start <=> month"), "left")
        .select(
            "month_start",
            in_months(months).alias("rewritten"),
            F.zeroifnull("count").alias("rows_before"),
            "rows_after",
            "cancelled_after",
            "arrdelay_sum_after",
        )
    )


def apply_corrections(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Upsert flight corrections, refresh the affected months and return the refresh report."""
    return refresh_and_report(
        warehouse, collect_months(merge_corrections(warehouse, corrections))
    )


def airport_changes(old_airports: DataFrame, new_airports: DataFrame) -> DataFrame:
    """Diff two airport snapshots by IATA code, comparing only the columns the fact table uses."""
    compared_columns = ["iata", *ORIGIN.details]
    tagged_old = old_airports.selectExpr(
        *compared_columns, "1 AS in_old", "0 AS in_new"
    )
    tagged_new = new_airports.selectExpr(
        *compared_columns, "0 AS in_old", "1 AS in_new"
    )
    return (
        tagged_old.union(tagged_new)
        .filter("iata IS NOT NULL")
        .groupBy(*compared_columns)
        .agg(F.sum("in_old").alias("in_old"), F.sum("in_new").alias("in_new"))
        .groupBy("iata")
        .agg(
            F.sum("in_old").alias("old_rows"),
            F.sum("in_new").alias("new_rows"),
            F.bool_or(F.expr("in_old <> in_new")).alias("differs"),
        )
        .filter("differs")
        .selectExpr(
            "iata",
            "if(old_rows = 0, 'added', if(new_rows = 0, 'removed', 'changed')) AS change_kind",
            "old_rows",
            "new_rows",
        )
    )


def refresh_airports(
    warehouse: Warehouse, new_airports: DataFrame, *, count_facts: bool = True
) -> DataFrame:
    """Apply a new airports snapshot, refresh the affected months and report changes per code.

    The airports table is replaced last, so a retry after a failure detects the same changes and
    leaves no month with stale attributes. Set ``count_facts=False`` to omit the before/after fact
    row counts, each of which requires a scan of the fact table.
    """
    warehouse.require(FACT.name)
    warehouse.open("flights")
    changes = materialize(airport_changes(warehouse.table("airports"), new_airports))

    def match_changed_airports(df: DataFrame) -> DataFrame:
        endpoints = df.withColumn(
            "iata", F.explode(F.expr("array(origin, nullif(dest, origin))"))
        )
        return join_lookup(endpoints, changes.select("iata"), ["iata"], "left_semi")

    def count_fact_rows(alias: str) -> DataFrame:
        return (
            match_changed_airports(warehouse.read(FACT))
            .groupBy("iata")
            .agg(F.count("*").alias(alias))
        )

    counts_before = (
        materialize(count_fact_rows("fact_rows_before")) if count_facts else None
    )
    if not changes.isEmpty():
        _refresh_months_using(warehouse, changes, new_airports)
    warehouse.replace(DIMENSION_TABLES["airports"], new_airports)
    if not count_facts:
        return changes
    report = changes.join(counts_before, "iata", "left").join(
        count_fact_rows("fact_rows_after"), "iata", "left"
    )
    return report.fillna(0)


def _refresh_months_using(
    warehouse: Warehouse, changes: DataFrame, new_airports: DataFrame
) -> None:
    """Refresh the months that reference a changed airport code.

    A single aggregation over the flights both finds those months and sizes their output files.
    """
    staged = stage_flights(warehouse.table("flights"))

    def flag_changed(df: DataFrame, join_key: str) -> DataFrame:
        flags = changes.selectExpr(f"iata AS {join_key}", f"true AS {join_key}_changed")
        return join_lookup(df, flags, [join_key], weigh=staged)

    counts = estimate_fact_counts(
        flag_changed(staged, "dest"), lambda _: new_airports, by=["dest_changed"]
    )
    sizes = materialize(flag_changed(counts, "origin"))
    months = collect_months(
        sizes.filter("origin_changed OR dest_changed"), "month_start"
    )
    refresh_months(warehouse, months, sizes=sizes, airports=new_airports)
