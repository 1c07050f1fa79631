"""Test streaming jobs with late, duplicate and replayed input."""

import datetime
from functools import partial
from pathlib import Path

import pytest

from offblock import schemas
from offblock.plans import refresh
from offblock.plans.fact import FACT, rebuild_fact
from offblock.plans.load import DIMENSION_TABLES, register_sources, store_sources
from offblock.sources.catalog import Catalog
from offblock.sources.dataset import Dataset
from offblock.sources.lake import ACCEPTED, REJECTED
from offblock.streaming import appends, arrivals, boards
from offblock.streaming.queries import maintain_live_warehouse
from tests.builders import (
    DIMENSIONS,
    Download,
    make_correction,
    data_files,
    make_flight,
    landed_tables,
    records_to_df,
    write_records,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.faults import SimulatedCrash, stopping_at, tearing_record
from tests.scans import counting_scans


def deliver(spark, folder: Path, job: arrivals.Job, schema, *records: dict) -> None:
    """Write any records to a new input file, then run the job from its checkpoint."""
    if records:
        file_count = len(list(folder.glob("inbox/*")))
        write_records(folder / f"inbox/{file_count}.parquet", records, schema)
    stream_df = arrivals.read_parquet_stream(spark, str(folder / "inbox"), schema)
    arrivals.run(job(stream_df), str(folder / "progress"))


def test_lines_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    tables = landed_tables(
        Download("2007.csv.bz2", ["1", "x", "", "1"], "FlightNum"),
        Download("notes.txt", ["2"]),
    )
    files_df = records_to_df(spark, tables["landed_files"], schemas.LANDED_FILES)
    lake_dir = tmp_path / "lake"
    job = partial(appends.ingest_lines, landed_files=files_df, folder=str(lake_dir))
    run_job = partial(deliver, spark, tmp_path, job, schemas.BINARY_LINES)
    run_job(*tables["flight_lines"][:2])
    run_job(*tables["flight_lines"][2:])
    files_before_restart = data_files(lake_dir)
    run_job()

    assert data_files(lake_dir) == files_before_restart
    read_output = partial(appends.read_ingested, spark, str(lake_dir))
    assert_same_rows(read_output(ACCEPTED).select("flightnum"), [(1,), (1,)])
    assert_same_rows(
        read_output(REJECTED).select("line", "reject_reason"), [("x", "bad_number")]
    )


def test_replayed_batch_does_not_duplicate_fact_rows(spark, tmp_path, warehouse):
    dataset = Dataset(spark, write_tables(tmp_path / "input", DIMENSIONS))
    register_sources(warehouse, dataset, DIMENSION_TABLES)
    job = partial(appends.grow_fact, warehouse=warehouse)
    run_job = partial(deliver, spark, tmp_path, job, schemas.FLIGHTS)
    run_job(make_flight())
    with tearing_record("_batches"):
        run_job(make_flight(year=1990), make_flight())
    run_job()
    fact_df = warehouse.read(FACT).selectExpr(
        "year(month_start)", "origin_airport_city"
    )
    assert_same_rows(fact_df, [(1990, "Zeno"), (2007, "Zeno"), (2007, "Zeno")])


def test_edge_case_batch_is_scanned_once_for_counts_and_once_per_table(
    spark, tmp_path, warehouse
):
    dimensions = DIMENSIONS | {
        "airports": [*DIMENSIONS["airports"], {"iata": "CCC"}, {"iata": None}]
    }
    dataset = Dataset(spark, write_tables(tmp_path / "input", dimensions))
    register_sources(warehouse, dataset, DIMENSION_TABLES)
    invalid_date_flights = [
        make_flight(year=None),
        make_flight(month=13),
        make_flight(month=2, dayofmonth=30),
    ]
    flights = [
        *invalid_date_flights,
        *[make_flight(origin=None)] * 2,
        make_flight(year=1, origin="CCC"),
    ]
    write_records(tmp_path / "inbox/odd.parquet", flights)
    write_records(tmp_path / "inbox/empty.parquet", [])
    stream_df = arrivals.read_parquet_stream(
        spark, str(tmp_path / "inbox"), schemas.FLIGHTS, files_per_batch=1
    )
    (writer,) = appends.grow_fact(stream_df, warehouse)
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()

    stored_df = warehouse.table("flights").select("year", "month")
    assert_same_rows(
        stored_df, [(flight["year"], flight["month"]) for flight in flights]
    )
    years_df = warehouse.read(FACT).selectExpr("year(month_start)")
    assert_same_rows(years_df, zip([None, None, None, 2007, 2007, 1, 1]))
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3 * len(
        flights
    )


def test_live_warehouse_maintenance_does_not_scan_fact_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, DIMENSIONS | {"flights": [make_flight(year=2006)]}
    )
    with counting_scans() as scans:
        fact_df = maintain_live_warehouse(spark, data_dir)
    assert_same_rows(fact_df.select("origin", "origin_airport_city"), [("AAA", None)])
    assert scans["flights"] and not scans[FACT.name]


def test_streamed_flights_persist_across_corrections_refreshes_and_rebuilds(
    spark, tmp_path, warehouse
):
    def assert_facts(city: str, *delays: float) -> None:
        fact_df = warehouse.read(FACT).select(
            "flightnum", "arrdelay_filled", "origin_airport_city"
        )
        assert_same_rows(
            fact_df,
            [(flightnum, delay, city) for flightnum, delay in enumerate(delays, 1)],
        )

    data_dir = write_tables(
        tmp_path / "input", DIMENSIONS | {"flights": [make_flight()]}
    )
    store_sources(warehouse, Dataset(spark, data_dir))
    rebuild_fact(warehouse)
    job = partial(appends.grow_fact, warehouse=warehouse)
    run_job = partial(deliver, spark, tmp_path, job, schemas.FLIGHTS)
    with stopping_at(Catalog, "refresh"):
        run_job(make_flight(flightnum=2), make_flight(flightnum=3))

    corrections = [
        make_correction(1, 1, arrdelay=10),
        make_correction(2, 1, flightnum=2, arrdelay=20),
    ]
    refresh.apply_corrections(
        warehouse, records_to_df(spark, corrections, schemas.FLIGHT_CORRECTIONS)
    )
    assert_facts("Zeno", 10.0, 20.0, 5.0)
    run_job(make_flight(flightnum=4))
    run_job()
    assert_facts("Zeno", 10.0, 20.0, 5.0, 5.0)

    new_airports_df = records_to_df(
        spark, [{"iata": "AAA", "city": "Newer"}], schemas.AIRPORTS
    )
    refresh.refresh_airports(warehouse, new_airports_df)
    assert_facts("Newer", 10.0, 20.0, 5.0, 5.0)
    rebuild_fact(warehouse)
    assert_facts("Newer", 10.0, 20.0, 5.0, 5.0)


def test_late_event_updates_departure_board_exactly_once_after_crash(
    spark, tmp_path, warehouse
):
    job = partial(boards.track_departures, warehouse=warehouse)
    run_job = partial(deliver, spark, tmp_path, job, schemas.FLIGHTS)
    run_job(
        make_flight(year=1990), make_flight(depdelay=None), make_flight(origin=None)
    )
    with stopping_at(Catalog, "refresh"):
        run_job(
            make_flight(year=1990, depdelay=15),
            make_flight(year=1990, cancelled=1, depdelay=99),
        )
    run_job()
    expected = [
        ("AAA", datetime.date(1990, 7, 2), 3, 1, 1, 10.0, 15.0),
        ("AAA", datetime.date(2007, 7, 2), 1, 0, 0, None, None),
    ]
    assert_same_rows(warehouse.read(boards.DEPARTURE_BOARD), expected)


def test_late_event_updates_aircraft_totals_but_not_location(
    spark, tmp_path, warehouse
):
    job = partial(boards.track_aircraft, warehouse=warehouse)
    run_job = partial(deliver, spark, tmp_path, job, schemas.FLIGHTS)
    run_job(
        make_flight(dest="CCC", arrdelay=50),
        make_flight(arrdelay=None),
        make_flight(tailnum="UNKNOWN"),
    )
    run_job(
        make_flight(dayofmonth=1, dest="AAA", distance=None), make_flight(arrdelay=-4)
    )
    first_departure = datetime.datetime(2007, 7, 1, 8)
    last_departure = datetime.datetime(2007, 7, 2, 8)
    expected = [("N1", 4, 1500, first_departure, last_departure, "BBB", -4.0)]
    assert_same_rows(warehouse.read(boards.AIRCRAFT_STATE), expected)


def test_duplicate_and_stale_corrections_do_not_overwrite_latest(
    spark, tmp_path, warehouse
):
    job = partial(boards.track_corrections, warehouse=warehouse)
    run_job = partial(deliver, spark, tmp_path, job, schemas.FLIGHT_CORRECTIONS)
    run_job(make_correction(1, 5, arrdelay=None))
    run_job(
        make_correction(1, 5, arrdelay=None),
        make_correction(2, 4),
        make_correction(3, 6, origin=None),
    )

    latest_df = warehouse.read(boards.LATEST_CORRECTIONS)
    assert_same_rows(
        latest_df.select("correction_id", "arrdelay", "version_count"), [(1, None, 2)]
    )
    quarantine_df = spark.read.parquet(warehouse.folder(boards.INCOMPLETE_CORRECTIONS))
    assert_same_rows(quarantine_df.select("correction_id"), [(3,)])


def test_job_polls_for_new_files_until_any_writer_fails(spark, tmp_path):
    def add_file_then_fail(batch_df, batch_id: int) -> None:
        if batch_id:
            raise SimulatedCrash(f"saw flight {batch_df.first().flightnum}")
        write_records(tmp_path / "inbox/_second.parquet", [make_flight(flightnum=2)])
        (tmp_path / "inbox/_second.parquet").rename(tmp_path / "inbox/second.parquet")

    write_records(tmp_path / "inbox/first.parquet", [make_flight()])
    stream_df = arrivals.read_parquet_stream(
        spark, str(tmp_path / "inbox"), schemas.FLIGHTS
    )
    healthy_writer = stream_df.writeStream.format("noop")
    failing_writer = stream_df.writeStream.foreachBatch(add_file_then_fail)
    with pytest.raises(Exception, match="saw flight 2"):
        arrivals.run(
            [healthy_writer, failing_writer],
            str(tmp_path / "progress"),
            every="1 second",
        )
    assert not spark.streams.active


def test_replay_emits_each_row_once_with_no_empty_batches(spark, tmp_path):
    batches = []

    def build_writers(df):
        return [
            df.writeStream.foreachBatch(
                lambda batch_df, _: batches.append(batch_df.collect())
            )
        ]

    arrivals.replay(
        spark.range(40).selectExpr("id div 2 AS id"),
        build_writers,
        str(tmp_path),
        deliveries=3,
    )
    assert len(batches) == 3 and all(batches)
    assert sorted(row.id for batch in batches for row in batch) == sorted(
        [*range(20)] * 2
    )
