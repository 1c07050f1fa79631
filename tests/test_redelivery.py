"""Test that a redelivered yearly file propagates to the lake, flights table and fact table."""

import datetime

from offblock import schemas
from offblock.plans import redelivery, refresh
from offblock.plans.elt import run_elt
from offblock.plans.fact import FACT
from offblock.plans.ingest import resolve_years
from offblock.sources.dataset import Dataset
from offblock.sources.landing import TableLandingZone
from offblock.sources.warehouse import Warehouse
from tests.builders import (
    Download,
    make_correction,
    csv_line,
    data_files,
    make_flight,
    landed_tables,
    records_to_df,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.faults import stopping_at


def make_yearly_download(
    file_year: int, *month_flightnum_pairs: tuple[int, int]
) -> Download:
    lines = [
        csv_line(make_flight(month=month, flightnum=n))
        for month, n in month_flightnum_pairs
    ]
    return Download(f"{file_year}.csv.bz2", lines)


def test_resumed_redelivery_deletes_only_superseded_flights(
    spark, tmp_path, lake, warehouse
):
    downloads = [
        make_yearly_download(2006, (5, 1), (7, 2)),
        make_yearly_download(2007, (6, 3), (7, 4), (7, 5)),
    ]
    downloads.append(make_yearly_download(2007, (7, 5), (8, 6)))
    initial_zone, updated_zone = (
        TableLandingZone(
            Dataset(
                spark, write_tables(tmp_path / str(n), landed_tables(*downloads[:n]))
            )
        )
        for n in (2, 3)
    )
    run_elt(spark, initial_zone, lake.root, warehouse.database, run_id="first")
    corrections = [make_correction(1, 1, flightnum=5, arrdelay=50)]
    refresh.apply_corrections(
        warehouse, records_to_df(spark, corrections, schemas.FLIGHT_CORRECTIONS)
    )
    may_files = data_files(tmp_path / f"warehouse/{FACT.name}/a/month_start=2007-05-01")

    resolved_years = resolve_years(updated_zone, [2006, 2007, 2008])
    with stopping_at(Warehouse, "overwrite_partitions"):
        redelivery.propagate(lake, warehouse, updated_zone, resolved_years)
    lake_files = data_files(tmp_path / "lake")
    affected_months = redelivery.propagate(
        lake, warehouse, updated_zone, resolved_years
    )

    assert affected_months == {datetime.date(2007, month, 1) for month in (6, 7, 8)}
    fact_df = warehouse.read(FACT).select("flightnum", "arrdelay_filled")
    assert_same_rows(fact_df, [(1, 5.0), (2, 5.0), (5, 50.0), (6, 5.0)])
    assert data_files(tmp_path / "lake") == lake_files
    final_files = data_files(tmp_path)
    assert may_files and may_files.items() <= final_files.items()
    assert not redelivery.propagate(lake, warehouse, updated_zone, resolved_years)
    assert data_files(tmp_path) == final_files
