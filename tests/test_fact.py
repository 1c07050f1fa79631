"""Test the layout, build options and maintenance of the staging view and fact table."""

import dataclasses
import datetime
import math
import random
import re
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from offblock import schemas
from offblock.analytics.dashboard import get_daily_city_departures
from offblock.plans import compaction, refresh
from offblock.plans.corrections import QUARANTINE, merge_corrections
from offblock.plans.fact import (
    FACT,
    fact_rows,
    estimate_fact_counts,
    filter_flights_by_months,
    in_months,
    rebuild_fact,
)
from offblock.plans.load import FLIGHTS_TABLE, register_sources
from offblock.plans.staging import STAGING_VIEW, publish_staging_view, stage_flights
from offblock.sources.dataset import Dataset
from offblock.sources.warehouse import Warehouse
from tests.builders import (
    DIMENSIONS,
    make_correction,
    data_files,
    make_flight,
    records_to_df,
    write_tables,
)
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    count_scanned_partitions,
)
from tests.faults import stopping_at, tearing_record
from tests.scans import counting_scans
from tests.writes import partitioned_writes

JUNE, JULY, AUGUST = (datetime.date(2007, month, 1) for month in (6, 7, 8))


def give_sources(
    warehouse: Warehouse, folder: Path, flights: list[dict], **dimensions
) -> None:
    input_dir = write_tables(
        folder / "input", DIMENSIONS | dimensions | {"flights": flights}
    )
    register_sources(warehouse, Dataset(warehouse.spark, input_dir))


def snapshot_partition_files(folder: Path, month: datetime.date) -> dict[Path, int]:
    files = data_files(folder / f"warehouse/{FACT.name}/a/month_start={month}")
    assert files
    return files


def assert_clustered(files: dict[Path, int]) -> None:
    """Assert that files are sorted by city and origin, and key ranges overlap only at boundaries."""
    tables = (
        pq.ParquetFile(path).read(list(FACT.cluster_by)).to_pylist() for path in files
    )
    keys_per_file = [
        [tuple(row[name] or "" for name in FACT.cluster_by) for row in rows]
        for rows in tables
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    key_ranges = sorted((keys[0], keys[-1]) for keys in keys_per_file)
    assert all(previous[1] <= current[0] for previous, current in pairwise(key_ranges))


def assert_fact_is_current(warehouse: Warehouse) -> None:
    expected = fact_rows(stage_flights(warehouse.table("flights")), warehouse.table)
    assert_same_rows(warehouse.read(FACT), collect_rows(expected))


def generate_random_flights(num_flights: int, months=(6, 7, 8)) -> list[dict]:
    rng = random.Random(num_flights)
    origins = ["AAA", "AAA", "BBB", "CCC", "ZZZ"]
    return [
        make_flight(
            month=rng.choice(months), origin=rng.choice(origins), airtime=rng.random()
        )
        for _ in range(num_flights)
    ]


def test_staging_view_is_not_materialized_and_has_column_comments(
    spark, tmp_path, warehouse
):
    give_sources(warehouse, tmp_path, [make_flight()])
    publish_staging_view(warehouse)
    view_name = warehouse.qualified(STAGING_VIEW)
    assert spark.catalog.getTable(view_name).tableType == "VIEW"
    descriptions = [
        column.description for column in spark.catalog.listColumns(view_name)
    ]
    assert len(descriptions) == 33 and all(descriptions)


def test_strict_staging_rejects_invalid_dates_but_allows_incomplete_dates(spark):
    incomplete_df = stage_flights(
        records_to_df(spark, [make_flight(month=None)]), strict=True
    )
    assert_same_rows(incomplete_df.select("date"), [(None,)])
    with pytest.raises(Exception, match="impossible date 2007-2-30"):
        stage_flights(
            records_to_df(spark, [make_flight(month=2, dayofmonth=30)]), strict=True
        ).collect()


def test_reopened_view_keeps_comments_and_reflects_table_updates(
    spark, tmp_path, warehouse
):
    warehouse.replace(FLIGHTS_TABLE, records_to_df(spark, [make_flight()]))
    publish_staging_view(warehouse)
    files = data_files(tmp_path)
    reopened = Warehouse.reopen(spark, warehouse.location)
    assert data_files(tmp_path) == files
    assert all(
        field.metadata["comment"] for field in reopened.table(STAGING_VIEW).schema
    )
    reopened.replace(
        FLIGHTS_TABLE, records_to_df(spark, [make_flight(cancelled=1)] * 2)
    )
    assert_same_rows(
        reopened.table(STAGING_VIEW).select("cancellation_status"), [("Yes",)] * 2
    )


def test_file_count_scales_with_partition_size_and_inexact_estimates_lose_no_rows(
    tmp_path, warehouse
):
    give_sources(
        warehouse, tmp_path, generate_random_flights(700, months=(6, 7, 7, 7, 7, 7, 8))
    )
    staged_df = stage_flights(warehouse.table("flights"))
    estimated_counts = estimate_fact_counts(
        staged_df.filter("month < 8"), warehouse.table
    )
    assert get_physical_plan(estimated_counts).count("Join") == 1
    small_file_table = dataclasses.replace(FACT, rows_per_file=150)
    warehouse.replace(
        small_file_table, fact_rows(staged_df, warehouse.table), estimated_counts
    )
    assert [
        len(snapshot_partition_files(tmp_path, month)) for month in (JUNE, JULY, AUGUST)
    ] == [1, 4, 1]
    assert_clustered(snapshot_partition_files(tmp_path, JULY))
    assert_fact_is_current(warehouse)


def test_fact_is_partitioned_by_month_and_clustered_by_city_and_origin(
    tmp_path, warehouse, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    give_sources(
        warehouse, tmp_path, [*generate_random_flights(300), make_flight(month=13)]
    )
    rebuild_fact(warehouse)
    for month in (JUNE, JULY, AUGUST):
        assert_clustered(snapshot_partition_files(tmp_path, month))
    assert warehouse.read(FACT).filter("date IS NULL").count() == 1

    date_range = datetime.date(2007, 7, 2), datetime.date(2007, 8, 1)
    city_departures = get_daily_city_departures(
        warehouse.read(FACT), *date_range, city="Zeno"
    )
    assert count_scanned_partitions(city_departures) == 2
    assert (
        count_scanned_partitions(warehouse.read(FACT).filter(in_months([JUNE, None])))
        == 2
    )
    assert [row[:3] for row in collect_rows(city_departures)] == [
        (date_range[0], "AAA", "Zeno")
    ]


def test_duplicate_flights_are_written_by_multiple_tasks(spark, tmp_path, warehouse):
    give_sources(warehouse, tmp_path, [])
    duplicates = records_to_df(spark, [make_flight()] * 90)
    small_file_table = dataclasses.replace(FACT, rows_per_file=10)
    warehouse.replace(
        small_file_table, fact_rows(stage_flights(duplicates), warehouse.table)
    )
    assert len(snapshot_partition_files(tmp_path, JULY)) > 1


def test_row_limit_in_test_run_applies_to_flights_not_fact_rows(tmp_path, warehouse):
    flights = [make_flight(flightnum=number) for number in range(150)]
    give_sources(warehouse, tmp_path, flights, carriers=DIMENSIONS["carriers"] * 2)
    rebuild_fact(warehouse, test_run=True)
    flight_numbers = {
        number for (number,) in collect_rows(warehouse.read(FACT).select("flightnum"))
    }
    assert len(flight_numbers) == 100
    full_fact = fact_rows(stage_flights(warehouse.table("flights")), warehouse.table)
    assert_same_rows(
        warehouse.read(FACT),
        collect_rows(full_fact.filter(full_fact.flightnum.isin(flight_numbers))),
    )


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_merge_corrections_is_order_independent_and_idempotent(spark, warehouse, order):
    existing_flights = [
        make_flight(),
        make_flight(arrdelay=6),
        make_flight(origin=None),
        *[make_flight(year=1999)] * 2,
    ]
    batches = [
        [
            make_correction(9, 1),
            make_correction(2, 1, flightnum=7),
            make_correction(3, 1, origin=None),
        ],
        [
            make_correction(4, 2, arrdelay=None),
            make_correction(5, 1, flightnum=7, arrdelay=70),
        ]
        * 2,
    ]
    warehouse.replace(FLIGHTS_TABLE, records_to_df(spark, existing_flights))
    for batch_index in order:
        batch = records_to_df(spark, batches[batch_index], schemas.FLIGHT_CORRECTIONS)
        merge_corrections(warehouse, batch)

    merged_df = warehouse.table("flights").select(
        "year", "arrdelay", "correction_id", "change_kind"
    )
    unchanged_rows = [
        (2007, 5.0, None, None),
        (1999, 5.0, None, None),
        (1999, 5.0, None, None),
    ]
    assert_same_rows(
        merged_df,
        [(2007, None, 4, "updated"), (2007, 70.0, 5, "inserted"), *unchanged_rows],
    )
    assert_same_rows(warehouse.read(QUARANTINE).select("correction_id"), [(3,)])


def test_merge_can_be_retried_after_partial_table_metadata_write(spark, warehouse):
    warehouse.replace(
        FLIGHTS_TABLE, records_to_df(spark, [make_flight(), make_flight(flightnum=2)])
    )
    batch = records_to_df(
        spark, [make_correction(1, 1, arrdelay=9)], schemas.FLIGHT_CORRECTIONS
    )
    with tearing_record("_tables/flights"):
        merge_corrections(warehouse, batch)
    reopened = Warehouse.reopen(spark, warehouse.location)
    merge_corrections(reopened, batch)
    assert_same_rows(
        reopened.table("flights").select("flightnum", "arrdelay"), [(1, 9.0), (2, 5.0)]
    )


def test_refresh_pushes_down_filters_to_all_scans_including_null_dates(
    spark, odd_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    flights = Dataset(spark, odd_dir).table("flights")
    filtered_df = filter_flights_by_months(flights, [JULY, None])
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)\], ReadSchema", get_physical_plan(filtered_df)
    )
    assert pushed_filters and all(
        "(year," in filters and "(month," in filters for filters in pushed_filters
    )
    expected = stage_flights(flights).filter(
        "date IS NULL OR trunc(date, 'month') = '2007-07-01'"
    )
    assert_same_rows(stage_flights(filtered_df), collect_rows(expected))


def test_corrections_refresh_only_affected_months(spark, tmp_path, warehouse):
    give_sources(warehouse, tmp_path, [])
    warehouse.replace(
        FLIGHTS_TABLE,
        records_to_df(spark, [*generate_random_flights(60), make_flight(year=None)]),
    )
    rebuild_fact(warehouse)
    june_fact_files = snapshot_partition_files(tmp_path, JUNE)
    june_flight_files = data_files(tmp_path / "warehouse/flights/a/year=2007/month=6")

    correction_records = [
        make_correction(1, 1),
        make_correction(2, 1, dayofmonth=32),
        make_correction(3, 1, year=1),
    ]
    corrections = records_to_df(spark, correction_records, schemas.FLIGHT_CORRECTIONS)
    report = refresh.apply_corrections(warehouse, corrections)
    rewritten_months = report.filter("rewritten").select("month_start")
    assert_same_rows(rewritten_months, zip([JULY, None, datetime.date(1, 7, 1)]))
    assert_fact_is_current(warehouse)
    assert_clustered(snapshot_partition_files(tmp_path, JULY))
    assert snapshot_partition_files(tmp_path, JUNE) == june_fact_files
    assert (
        june_flight_files
        and june_flight_files.items() <= data_files(tmp_path / "warehouse").items()
    )


def test_refresh_clears_partitions_without_flights(spark, tmp_path, warehouse):
    give_sources(
        warehouse,
        tmp_path,
        [make_flight(month=6), make_flight(month=7), make_flight(month=None)],
    )
    rebuild_fact(warehouse)
    warehouse.replace(FLIGHTS_TABLE, records_to_df(spark, [make_flight(month=6)]))
    refresh.refresh_months(warehouse, [JULY, None])
    assert_fact_is_current(warehouse)


def test_interrupted_airport_refresh_can_be_retried(spark, tmp_path, warehouse):
    give_sources(
        warehouse,
        tmp_path,
        [make_flight(month=6), make_flight(origin="CCC", dest="NEW")],
    )
    rebuild_fact(warehouse)
    june_fact_files = snapshot_partition_files(tmp_path, JUNE)
    airport_records = [
        *DIMENSIONS["airports"][:2],
        {"iata": "NEW", "city": "A"},
        {"iata": "NEW"},
    ]
    new_airports = records_to_df(spark, airport_records, schemas.AIRPORTS)

    with stopping_at(Warehouse, "overwrite_partitions"):
        refresh.refresh_airports(warehouse, new_airports)
    report = refresh.refresh_airports(warehouse, new_airports)
    assert_same_rows(
        report, [("CCC", "removed", 1, 0, 1, 2), ("NEW", "added", 0, 2, 1, 2)]
    )
    assert_same_rows(warehouse.table("airports"), collect_rows(new_airports))
    assert_fact_is_current(warehouse)
    assert snapshot_partition_files(tmp_path, JUNE) == june_fact_files
    assert pq.read_table(tmp_path / "input/airports.parquet").num_rows == 3


def test_airport_refresh_scans_once_each_for_counts_dated_and_undated_flights(
    spark, tmp_path, warehouse
):
    give_sources(
        warehouse,
        tmp_path,
        [make_flight(), make_flight(dayofmonth=32), make_flight(year=None)],
    )
    rebuild_fact(warehouse)
    new_airports = records_to_df(spark, DIMENSIONS["airports"][1:], schemas.AIRPORTS)
    with counting_scans() as scans:
        refresh.refresh_airports(warehouse, new_airports)
    assert scans["flights"] == 3
    with counting_scans() as scans_without_changes:
        refresh.refresh_airports(warehouse, new_airports)
    assert scans_without_changes["flights"] == 0
    assert_fact_is_current(warehouse)


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_airport_refresh_handles_null_and_duplicate_keys(
    spark, tmp_path, warehouse, configure, broadcast_limit
):
    flights = [
        make_flight(month=6, origin=None, dest=None),
        make_flight(month=6, dayofmonth=31),
        *[make_flight(origin=None, dest="CCC")] * 2,
        make_flight(month=8, origin="CCC", dest=None),
        make_flight(year=None, origin="CCC", dest="CCC"),
    ]
    give_sources(warehouse, tmp_path, flights)
    rebuild_fact(warehouse)
    june_fact_files = snapshot_partition_files(tmp_path, JUNE)
    airport_records = [
        *DIMENSIONS["airports"],
        DIMENSIONS["airports"][2],
        {"iata": None, "city": "A"},
    ]
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    report = refresh.refresh_airports(
        warehouse, records_to_df(spark, airport_records, schemas.AIRPORTS)
    )
    assert_same_rows(report, [("CCC", "changed", 1, 2, 4, 10)])
    assert_fact_is_current(warehouse)
    assert snapshot_partition_files(tmp_path, JUNE) == june_fact_files


def test_refresh_with_null_dates_scans_each_source_partition_once(
    spark, tmp_path, warehouse
):
    month_days = [
        (7, 2),
        (7, 32),
        (7, None),
        (8, 0),
        (6, 30),
        (6, 31),
        (2, 29),
        (13, 1),
        (None, 1),
    ]
    flights = [make_flight(month=month, dayofmonth=day) for month, day in month_days]
    give_sources(warehouse, tmp_path, [])
    warehouse.replace(FLIGHTS_TABLE, records_to_df(spark, flights))
    warehouse.create(FACT)
    with partitioned_writes() as written_dfs:
        refresh.refresh_months(warehouse, [JULY, None])
    path_counts = re.findall(
        r"\((\d+) paths\)[^\n]*PartitionFilters: \[[^\]]",
        get_physical_plan(written_dfs[0]),
    )
    assert sum(map(int, path_counts)) == len({month for month, _ in month_days})
    assert_same_rows(
        warehouse.read(FACT).select("month_start"), [(JULY,), *[(None,)] * 7]
    )


@pytest.mark.parametrize(("target_bytes", "files"), [(45_000, 2), (100_000, 1)])
def test_recluster_preserves_rows_and_compacts_files(
    spark, tmp_path, warehouse, target_bytes, files
):
    give_sources(warehouse, tmp_path, [])
    for size in (3000, 3001, 3002):
        flights = records_to_df(
            spark, generate_random_flights(size, months=(7, 7, None))
        )
        batch = fact_rows(stage_flights(flights), warehouse.table)
        warehouse.append_once(
            f"batch-{size}", (FACT, batch, [("2007-07-01",), (None,)])
        )
    rows_before = collect_rows(warehouse.read(FACT))
    files_before = snapshot_partition_files(tmp_path, JULY)

    def compute_target_file_count(paths: dict[Path, int]) -> int:
        return math.ceil(sum(path.stat().st_size for path in paths) / target_bytes)

    assert compute_target_file_count(files_before) > files
    stats_before = compaction.recluster(warehouse, target_bytes=target_bytes)
    assert_same_rows(warehouse.read(FACT), rows_before)
    assert_clustered(snapshot_partition_files(tmp_path, JULY))
    report = {
        row[0]: row[-2:]
        for row in collect_rows(compaction.recluster_report(warehouse, stats_before))
    }
    assert report.keys() == {JULY, None}
    assert report[JULY] == (len(files_before), files)
    assert compute_target_file_count(snapshot_partition_files(tmp_path, JULY)) == files
    compaction.recluster(warehouse, [JULY], target_bytes)
    assert len(snapshot_partition_files(tmp_path, JULY)) == files
