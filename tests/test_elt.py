"""Test that the ELT job, from landed files to the fact table, resumes after an interruption."""

from functools import partial

from offblock.plans.elt import run_elt
from offblock.plans.fact import FACT
from offblock.sources.dataset import Dataset
from offblock.sources.landing import TableLandingZone
from offblock.sources.warehouse import Warehouse
from tests.builders import (
    Download,
    data_files,
    landed_tables,
    write_tables,
    yearly_download,
)
from tests.comparison import assert_same_rows
from tests.faults import stopping_at


def test_run_resumes_from_first_incomplete_stage(spark, tmp_path, lake, warehouse):
    carriers = Download("carriers.csv", ["XA,Example Air"], "code,description")
    tables = landed_tables(yearly_download(2007, *range(120)), carriers)
    landing = TableLandingZone(Dataset(spark, write_tables(tmp_path / "input", tables)))
    run = partial(
        run_elt, spark, landing, lake.root, warehouse_folder=warehouse.location
    )

    with stopping_at(
        Warehouse, "replace", lambda _, table, *args: table.name == "flights"
    ):
        run(f"{warehouse.database}_1", run_id="night")
    ingested_files = data_files(tmp_path / "lake")
    with stopping_at(Warehouse, "replace", lambda _, table, *args: table == FACT):
        run(f"{warehouse.database}_2", run_id="night")
    loaded_files = data_files(tmp_path / "warehouse/flights")

    assert run(f"{warehouse.database}_3", run_id="night", test_run=True).count() == 100
    fact = run(f"{warehouse.database}_4", run_id="night")
    expected = [(flight_number, "Example Air", None) for flight_number in range(120)]
    assert_same_rows(
        fact.select("flightnum", "carrier_description", "plane_type"), expected
    )
    assert ingested_files and data_files(tmp_path / "lake") == ingested_files
    assert loaded_files and data_files(tmp_path / "warehouse/flights") == loaded_files

    completed_run_files = data_files(tmp_path)
    assert run(f"{warehouse.database}_5", run_id="night").count() == 120
    assert data_files(tmp_path) == completed_run_files

    previous_version = warehouse.files_of(FACT.name)
    assert run(f"{warehouse.database}_5", run_id="next night").count() == 120
    assert not data_files(tmp_path / "lake").keys() & completed_run_files.keys()
    assert warehouse.files_of(FACT.name) != previous_version
