"""Test CLI commands by running them in sequence, as a scheduler would."""

import bz2
import inspect
import json
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from offblock import cli, schemas
from offblock.plans.load import SOURCE_TABLES
from offblock.registry import ANALYSES
from tests.builders import (
    FLIGHT_HEADER,
    make_correction,
    make_flight,
    landed_tables,
    manifest_body,
    manifest_entry,
    write_records,
    write_tables,
    yearly_download,
)

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args) -> None:
    cli.main([str(arg) for arg in args])


def run_and_read_output(folder: Path, *args) -> list[dict]:
    output_path = folder / uuid.uuid4().hex
    run_cli(*args, "--output", output_path)
    return pq.read_table(output_path).to_pylist()


def test_end_to_end_from_downloads_to_dashboard(tmp_path, capsys):
    def make_warehouse_args() -> list:
        """Use a unique database so each command sees an empty catalog, as a new process would."""
        return [
            "--database",
            f"test_{uuid.uuid4().hex}",
            "--warehouse",
            tmp_path / "warehouse",
        ]

    def write_download(year: int, *flight_numbers: int) -> None:
        text = "\n".join([FLIGHT_HEADER, *yearly_download(year, *flight_numbers).lines])
        (tmp_path / f"{year}.csv.bz2").write_bytes(bz2.compress(text.encode()))

    lake_args = ["--lake", tmp_path / "lake"]
    ingest_args = ["--downloads", tmp_path, *lake_args]
    write_download(2006, 1, 2)
    (tmp_path / "airports.csv").write_text("iata,airport,city\nAAA,Alder,Zeno\n")
    (month,) = run_and_read_output(
        tmp_path, "run-all", *ingest_args, *make_warehouse_args(), "--years", "2006"
    )
    assert (month["fact_rows"], month["with_origin"], month["with_dest"]) == (2, 2, 0)

    write_download(2007, 3)
    years = run_and_read_output(
        tmp_path, "ingest-flights", *ingest_args, "--years", "2007-2008"
    )
    assert {row["status"]: row["lake_rows"] for row in years} == {
        "loaded": 1,
        "not_landed": 0,
    }
    accepted_path = tmp_path / "lake/flights_data/parquet/outcome=accepted"
    run_cli(
        "load-table",
        accepted_path,
        "--table",
        "flights",
        "--cluster-column",
        "year",
        *make_warehouse_args(),
    )
    run_cli("build-fact", *make_warehouse_args())

    corrections = [make_correction(1, 1, flightnum=3, depdelay=45)]
    write_records(
        tmp_path / "corrections/a.parquet", corrections, schemas.FLIGHT_CORRECTIONS
    )
    (month,) = run_and_read_output(
        tmp_path, "apply-corrections", tmp_path / "corrections", *make_warehouse_args()
    )
    assert (month["rows_before"], month["rows_after"]) == (1, 1)

    (tmp_path / "airports.csv").write_text("iata,airport,city\nAAA,Alder,New Zeno\n")
    assert (
        run_and_read_output(tmp_path, "ingest-list", "airports.csv", *ingest_args) == []
    )
    (change,) = run_and_read_output(
        tmp_path, "refresh-airports", *lake_args, *make_warehouse_args()
    )
    assert (change["iata"], change["change_kind"]) == ("AAA", "changed")

    write_records(tmp_path / "inbox/a.parquet", [make_flight(flightnum=4)])
    stream_args = ["--inbox", tmp_path / "inbox", "--progress", tmp_path / "progress"]
    run_cli("stream", "fact", *stream_args, *make_warehouse_args())
    months = run_and_read_output(
        tmp_path, "recluster", "--months", "2007-07", *make_warehouse_args()
    )
    assert {(row["files_before"], row["files_after"]) for row in months} == {
        (None, 1),
        (2, 1),
    }

    run_cli("publish-dashboard", *make_warehouse_args())
    (origin,) = pq.read_table(
        tmp_path / "warehouse/dashboard_origin_delay/a"
    ).to_pylist()
    assert origin["origin_airport_city"] == "New Zeno"
    assert (origin["flights"], origin["avg_dep_delay"]) == (4, 15.0)

    (route,) = run_and_read_output(
        tmp_path, "analyse", "distance_check", *make_warehouse_args()
    )
    assert (route["flights"], route["usual_distance"]) == (4, 500)

    model_args = ["--model", tmp_path / "model"]
    run_cli(
        "train", "delay", "--held-out-from", 2007, *model_args, *make_warehouse_args()
    )
    assert json.loads(capsys.readouterr().out)["observed_rate"] == 0
    (prediction,) = run_and_read_output(
        tmp_path, "score", tmp_path / "inbox", *model_args
    )
    assert 0 < prediction["probability"] < 0.5


def test_plans_downloads_from_manifest_file(tmp_path):
    entries = [
        manifest_entry("1987.csv.bz2", "first"),
        manifest_entry("1987.csv.bz2", "second"),
    ]
    (tmp_path / "manifest.json").write_text(manifest_body(entries))
    options = ["--years", "1987", "--url-prefix", "https://files.example/"]
    plan = run_and_read_output(
        tmp_path, "plan-downloads", tmp_path / "manifest.json", *options
    )
    assert {row["label"]: row["download_url"] for row in plan} == {
        "1987.csv.bz2": "https://files.example/first",
        **dict.fromkeys(["airports.csv", "carriers.csv", "plane-data.csv"]),
    }


def test_ingests_planned_files_and_applies_redeliveries(tmp_path):
    entries = [manifest_entry(f"{year}.csv.bz2", "some id") for year in (2006, 2007)]
    manifest_path = tmp_path / "manifest.json"
    lake_args = ["--lake", tmp_path / "lake"]
    manifest_path.write_text(manifest_body(entries))
    plan = {
        row["label"]: row
        for row in run_and_read_output(tmp_path, "plan-downloads", manifest_path)
    }
    raw_path, parquet_path = (
        tmp_path / "lake" / plan["2007.csv.bz2"][k]
        for k in ("raw_path", "parquet_path")
    )
    raw_path.parent.mkdir(parents=True)
    header = b"Year,Month,DayofMonth,Gate\n"
    raw_path.write_bytes(bz2.compress(header + b"2007,7,1,A\n\n  \n2007,8,1"))

    report = {
        row["label"]: row
        for row in run_and_read_output(
            tmp_path, "ingest-planned", manifest_path, *lake_args
        )
    }
    assert list(report["2007.csv.bz2"].values())[3:] == ["loaded", 4, 1, 1, 2, 2 * 26]
    assert [report[f"{y}.csv.bz2"]["status"] for y in (2005, 2006)] == [
        "missing",
        "not_landed",
    ]
    assert pq.read_table(parquet_path)["month"].to_pylist() == [7, 8]

    warehouse_args = [
        "--database",
        f"test_{uuid.uuid4().hex}",
        "--warehouse",
        tmp_path / "warehouse",
    ]
    assert (
        len(
            run_and_read_output(
                tmp_path,
                "run-all",
                "--manifest",
                manifest_path,
                *lake_args,
                *warehouse_args,
            )
        )
        == 2
    )
    (column,) = run_and_read_output(tmp_path, "undeclared-columns", *lake_args)
    assert list(column.values()) == ["2007.csv.bz2", 4, "Gate"]

    raw_path.write_bytes(bz2.compress(header + b"2007,7,2,B\n"))
    months = run_and_read_output(
        tmp_path,
        "apply-redeliveries",
        "--manifest",
        manifest_path,
        *lake_args,
        *warehouse_args,
    )
    assert sorted((row["rows_before"], row["rows_after"]) for row in months) == [
        (1, 0),
        (1, 1),
    ]
    catalog_rows = run_and_read_output(tmp_path, "describe", *warehouse_args)
    assert [
        row["row_count"] for row in catalog_rows if row["object_name"] == "flights"
    ] == [1] * 29


def test_streams_lines_into_lake(tmp_path):
    tables = landed_tables(yearly_download(2007, 8))
    write_records(
        tmp_path / "inbox/a.parquet", tables["flight_lines"], schemas.BINARY_LINES
    )
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("inbox", "progress", "lake")
    ]
    run_cli("stream-lines", "--tables", write_tables(tmp_path, tables), *path_args)
    assert pq.read_table(tmp_path / "lake/outcome=accepted")[
        "flightnum"
    ].to_pylist() == [8]


def test_query_prints_preview(odd_dir, capsys):
    run_cli("query", "cancel_by_reason", "--tables", odd_dir)
    assert "Weather" in capsys.readouterr().out


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_requires_only_warehouse_tables(name):
    parameters = inspect.signature(ANALYSES[name]).parameters.values()
    assert {p.name for p in parameters if p.default is p.empty} <= SOURCE_TABLES.keys()


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        run_cli("query", "--help")
    assert "top_routes\n    The twenty routes" in capsys.readouterr().out
