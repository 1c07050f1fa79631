"""Test file ingestion into the lake: raw archiving, quarantine, reruns and backfills.

The input files are synthetic and intentionally contain garbled and malformed lines.
"""

import bz2
import dataclasses
from pathlib import Path

import pytest

from offblock.plans.backfill import BackfillLedger, backfill
from offblock.plans.ingest import (
    ingest_dimension,
    ingest_years,
    undeclared_columns_report,
)
from offblock.sources.dataset import Dataset
from offblock.sources.feeds import DIMENSION_FEEDS, FLIGHT_FEED
from offblock.sources.lake import Lake
from offblock.sources.landing import DownloadFolder, TableLandingZone
from tests.builders import (
    Download,
    data_files,
    landed_tables,
    write_tables,
    yearly_download,
)
from tests.comparison import assert_same_rows
from tests.faults import stopping_at

CARRIERS = Download(
    "carriers.csv",
    ["NA,North Air", '07,"Air, ""Seven"""', ",NA"],
    header="Code,Description",
)


def land_downloads(
    spark, folder: Path, *downloads: Download, **options
) -> TableLandingZone:
    return TableLandingZone(
        Dataset(spark, write_tables(folder, landed_tables(*downloads))), **options
    )


def get_accepted_flight_numbers(lake: Lake):
    return lake.accepted(FLIGHT_FEED).select("file_year", "flightnum")


def test_archive_preserves_raw_bytes_in_part_files_with_headers(spark, tmp_path, lake):
    lines = [f"{n},Næ\xff{n}" for n in range(40)] + ["x,bad", ""]
    download = Download("1995.csv.bz2", lines, "FlightNum,TAILNUM")
    ingest_years(
        lake, land_downloads(spark, tmp_path, download, max_part_lines=10), [1995]
    )

    parts = [bz2.decompress(path.read_bytes()) for path in tmp_path.rglob("part-*.bz2")]
    assert len(parts) == 5
    assert {part.splitlines()[0] for part in parts} == {b"FlightNum,TAILNUM"}
    archived_lines = [
        line.decode("latin-1") for part in parts for line in part.splitlines()[1:]
    ]
    assert sorted(archived_lines) == sorted(lines)

    accepted_df = lake.accepted(FLIGHT_FEED).select(
        "file_year", "year", "flightnum", "tailnum"
    )
    assert_same_rows(accepted_df, [(1995, None, n, f"Næ\xff{n}") for n in range(40)])
    expected_quarantined = [
        (1995, 1, "1995.csv.bz2", "bad_number", "flightnum", "x,bad")
    ]
    assert_same_rows(lake.quarantine(FLIGHT_FEED), expected_quarantined)


def test_rerun_fully_overwrites_only_requested_years(spark, tmp_path, lake):
    initial_downloads = [
        yearly_download(2000, 1),
        yearly_download(2001, 2, 3),
        Download("2002.csv.bz2", ["x"]),
    ]
    ingest_years(
        lake,
        land_downloads(spark, tmp_path / "first", *initial_downloads),
        range(2000, 2003),
    )
    unaffected_partition = (
        tmp_path / "lake/flights_data/parquet/outcome=accepted/file_year=2000"
    )
    files_before = data_files(unaffected_partition)

    rerun_downloads = [Download("2001.csv.bz2", []), yearly_download(2002, 4, 4)]
    ingest_years(
        lake, land_downloads(spark, tmp_path / "again", *rerun_downloads), [2001, 2002]
    )
    assert_same_rows(
        get_accepted_flight_numbers(lake), [(2000, 1), (2002, 4), (2002, 4)]
    )
    assert lake.quarantine(FLIGHT_FEED).isEmpty()
    assert files_before and data_files(unaffected_partition) == files_before


def test_strict_load_fails_on_malformed_line_and_preserves_existing_data(
    spark, tmp_path, lake
):
    valid_landing = land_downloads(
        spark, tmp_path / "good", yearly_download(2000, 1), CARRIERS
    )
    ingest_years(lake, valid_landing, [2000], strict=True)
    ingest_dimension(lake, valid_landing, "carriers.csv", strict=True)

    malformed_downloads = [
        Download("2000.csv.bz2", ["2000", "x"]),
        dataclasses.replace(CARRIERS, lines=['"a']),
    ]
    invalid_landing = land_downloads(spark, tmp_path / "bad", *malformed_downloads)
    with pytest.raises(Exception, match="2000.csv.bz2: bad_number: x"):
        ingest_years(lake, invalid_landing, [2000], strict=True)
    with pytest.raises(Exception, match="carriers.csv: bad_quoting"):
        ingest_dimension(lake, invalid_landing, "carriers.csv", strict=True)
    assert_same_rows(get_accepted_flight_numbers(lake), [(2000, 1)])
    assert lake.accepted(DIMENSION_FEEDS["carriers.csv"]).count() == 3


@pytest.mark.parametrize(("verbatim", "code"), [((), None), (("code",), "NA")])
def test_verbatim_columns_preserve_null_tokens(spark, tmp_path, lake, verbatim, code):
    feed = dataclasses.replace(DIMENSION_FEEDS["carriers.csv"], verbatim=verbatim)
    carriers = ingest_dimension(
        lake, land_downloads(spark, tmp_path, CARRIERS), "carriers.csv", feed=feed
    )
    assert_same_rows(
        carriers, [(code, "North Air"), ("07", 'Air, "Seven"'), (None, None)]
    )


def test_downloaded_file_is_read_in_place_by_multiple_tasks(
    spark, tmp_path, lake, configure
):
    text = "TailNum,FlightNum\r\n" + "".join(
        f"Næ{n * 7919},{n}\r\n" for n in range(20_000)
    )
    (tmp_path / "1990.csv.bz2").write_bytes(
        bz2.compress(text.encode("latin-1"), compresslevel=1)
    )
    configure("spark.sql.files.maxPartitionBytes", 30_000)

    deliveries = ingest_years(lake, DownloadFolder(spark, str(tmp_path)), [1990, 1991])
    assert [delivery.status for delivery in deliveries] == ["landed", "not_landed"]
    assert len(data_files(tmp_path / "lake")) > 1
    accepted_df = lake.accepted(FLIGHT_FEED).select("flightnum", "tailnum")
    assert_same_rows(accepted_df, [(n, f"Næ{n * 7919}") for n in range(20_000)])


def test_downloaded_dimension_supports_quoted_header(spark, tmp_path, lake):
    text = '"iata","airport","state","lat"\n"AAA","Alder, Ünë","XX",40.5\n'
    (tmp_path / "airports.csv").write_text(text, encoding="utf-8-sig")
    airports = ingest_dimension(
        lake, DownloadFolder(spark, str(tmp_path)), "airports.csv"
    )
    assert_same_rows(airports, [("AAA", "Alder, Ünë", None, None, 40.5, None)])


@pytest.mark.parametrize("downloaded", [False, True])
def test_every_non_empty_line_is_accepted_or_quarantined(
    spark, tmp_path, lake, downloaded
):
    names = ["a\uffffb", "\ufffec", "d\re", "\ufeff\x00\x85\u2028"]
    lines = [
        "\ufffeX,first",
        *(f"X,{name}" for name in names),
        "",
        "  ",
        "code,description",
        'a"',
    ]
    carriers = Download("carriers.csv", lines, "code,description")
    flights = Download(
        "2000.csv.bz2", ["", "1", "   ", "\t", "FlightNum", "2", ""], "FlightNum"
    )
    landing = land_downloads(spark, tmp_path / "tables", carriers, flights)
    if downloaded:
        (tmp_path / carriers.label).write_bytes(
            "\n".join([carriers.header, *lines]).encode()
        )
        text = "".join(f"{line}\n" for line in [flights.header, *flights.lines])
        (tmp_path / flights.label).write_bytes(bz2.compress(text.encode()))
        landing = DownloadFolder(spark, str(tmp_path))

    expected_accepted = [("\ufffeX", "first"), ("  ", None), ("code", "description")]
    expected_accepted += [("X", name) for name in names]
    assert_same_rows(ingest_dimension(lake, landing, carriers.label), expected_accepted)
    assert_same_rows(
        lake.quarantine(DIMENSION_FEEDS[carriers.label]).select("line"), [('a"',)]
    )
    ingest_years(lake, landing, [2000])
    assert_same_rows(get_accepted_flight_numbers(lake), [(2000, 1), (2000, 2)])
    assert_same_rows(
        lake.quarantine(FLIGHT_FEED).select("line"), zip(["   ", "\t", "FlightNum"])
    )


def test_undeclared_columns_are_preserved_and_reported(spark, tmp_path, lake):
    carriers = Download("carriers.csv", ['XA,"a, b",xa', "XB,NA"], "Code,Founded,CODE")
    landing = land_downloads(
        spark, tmp_path, carriers, Download("2000.csv.bz2", [], "Year,Remarks")
    )
    ingest_dimension(lake, landing, carriers.label)
    ingest_years(lake, landing, [2000])
    undeclared_df = lake.with_undeclared(DIMENSION_FEEDS[carriers.label]).select(
        "code", "undeclared.value"
    )
    assert_same_rows(undeclared_df, [("XA", ["a, b", "xa"]), ("XB", [None, None])])
    carrier_columns = [("carriers.csv", 2, "Founded"), ("carriers.csv", 3, "CODE")]
    assert_same_rows(
        undeclared_columns_report(lake),
        [*carrier_columns, ("2000.csv.bz2", 2, "Remarks")],
    )


def test_interrupted_backfill_resumes_without_reloading_completed_years(
    spark, tmp_path, lake
):
    downloads = [
        yearly_download(1997, 1),
        yearly_download(1998, 2, 3),
        yearly_download(2000, 9),
    ]
    tables = landed_tables(*downloads, Download("1999.csv.bz2", ["x"]))
    del tables["landed_files"][2]
    landing = TableLandingZone(Dataset(spark, write_tables(tmp_path, tables)))
    years = range(1996, 2001)

    with stopping_at(
        BackfillLedger, "finish", lambda _, delivery, run: delivery.file_id == 2
    ):
        backfill(lake, landing, years, years_per_job=2)
    completed_partition = (
        tmp_path / "lake/flights_data/parquet/outcome=accepted/file_year=1997"
    )
    files_after_first_run = data_files(completed_partition)

    expected_report = [
        (1996, "not_listed", None, None, 0, 0),
        (1997, "loaded", 1, 1, 1, 0),
        (1998, "loaded", 2, 2, 2, 0),
        (1999, "loaded", 4, 2, 0, 1),
        (2000, "not_landed", None, None, 0, 0),
    ]
    assert_same_rows(backfill(Lake(spark, lake.root), landing, years), expected_report)
    assert (
        files_after_first_run
        and data_files(completed_partition) == files_after_first_run
    )

    files_after_second_run = data_files(tmp_path / "lake")
    assert_same_rows(backfill(lake, landing, years), expected_report)
    assert data_files(tmp_path / "lake") == files_after_second_run


def test_backfill_reloads_redelivered_year(spark, tmp_path, lake):
    downloads = [
        yearly_download(2000, 1),
        yearly_download(2001, 2),
        yearly_download(2001, 5, 6),
    ]
    backfill(
        lake, land_downloads(spark, tmp_path / "first", *downloads[:2]), [2000, 2001]
    )
    report = backfill(
        lake, land_downloads(spark, tmp_path / "again", *downloads), [2000, 2001]
    )
    assert_same_rows(
        report, [(2000, "loaded", 1, 1, 1, 0), (2001, "loaded", 3, 2, 2, 0)]
    )
