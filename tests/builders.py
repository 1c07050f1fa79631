"""Builders for small test tables. All airports, carriers, aircraft and files are synthetic."""

import datetime
import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offblock.schemas import FLIGHT_COLUMNS, FLIGHTS
from offblock.session import create_small_df
from offblock.sources.dataset import INPUT_SCHEMAS
from offblock.sources.feeds import DIMENSION_FEEDS, FLIGHT_FEED

NOON = datetime.datetime(2008, 5, 1, 12)

FLIGHT_HEADER = ",".join(FLIGHT_COLUMNS)

DIMENSIONS = {
    "airports": [
        {
            "iata": "AAA",
            "airport": "Alder Field",
            "city": "Zeno",
            "lat": 40.0,
            "long": -100.0,
        },
        {
            "iata": "BBB",
            "airport": "Birch Field",
            "city": "Yarm",
            "lat": 41.0,
            "long": -90.0,
        },
        {
            "iata": "CCC",
            "airport": "Cedar Field",
            "city": "Yarm",
            "lat": 41.2,
            "long": -90.3,
        },
    ],
    "carriers": [{"code": "XA", "description": "Example Air"}],
    "plane_data": [{"tailnum": "N1", "type": "Corporation", "manufacturer": "Acme"}],
}


def make_flight(**overrides) -> dict:
    """Build a valid flight record for Monday 2 July 2007, then apply ``overrides``."""
    defaults = {
        "year": 2007,
        "month": 7,
        "dayofmonth": 2,
        "dayofweek": 1,
        "deptime": 805.0,
        "crsdeptime": 800,
        "arrtime": 1005.0,
        "crsarrtime": 1000,
        "uniquecarrier": "XA",
        "flightnum": 1,
        "tailnum": "N1",
        "actualelapsedtime": 120.0,
        "crselapsedtime": 120.0,
        "airtime": 100.0,
        "arrdelay": 5.0,
        "depdelay": 5.0,
        "origin": "AAA",
        "dest": "BBB",
        "distance": 500,
        "taxiin": 5.0,
        "taxiout": 15.0,
        "cancelled": 0,
        "diverted": 0,
    }
    return dict.fromkeys(FLIGHT_COLUMNS) | defaults | overrides


def make_correction(correction_id: int, hour: int, **overrides) -> dict:
    """Build a flight correction received ``hour`` hours after ``NOON``."""
    received_at = NOON + datetime.timedelta(hours=hour)
    return {"correction_id": correction_id, "received_at": received_at} | make_flight(
        **overrides
    )


def csv_line(record: dict, header: str = FLIGHT_HEADER) -> str:
    values = (record.get(name.lower()) for name in header.split(","))
    return ",".join("NA" if value is None else str(value) for value in values)


def manifest_entry(label: str | None, persistent_id: str | None, **data_file) -> dict:
    return {"label": label, "dataFile": {"persistentId": persistent_id, **data_file}}


def manifest_body(entries: Iterable[dict | None]) -> str:
    return json.dumps({"id": 7, "datasetVersion": {"files": list(entries)}}, indent=1)


@dataclass(frozen=True)
class Download:
    label: str
    lines: Sequence[str]
    header: str = FLIGHT_HEADER


def yearly_download(year: int, *flight_numbers: int) -> Download:
    lines = [
        csv_line(make_flight(year=year, flightnum=number)) for number in flight_numbers
    ]
    return Download(f"{year}.csv.bz2", lines)


def landed_tables(*downloads: Download) -> dict[str, list[dict]]:
    """Build landing tables with file ids from 1; the manifest lists the latest file per label."""
    tables = {name: [] for name in INPUT_SCHEMAS if name.endswith(("_lines", "_files"))}
    line_ids, entries_by_label = count(), {}
    for file_id, download in enumerate(downloads, 1):
        entries_by_label[download.label] = manifest_entry(
            download.label, f"id/{file_id}"
        )
        tables["landed_files"].append(
            {
                "file_id": file_id,
                "label": download.label,
                "persistent_id": f"id/{file_id}",
                "landed_at": NOON + datetime.timedelta(days=file_id // 2),
                "header_line": download.header,
            }
        )
        feed = DIMENSION_FEEDS.get(download.label, FLIGHT_FEED)
        tables[feed.lines_table] += [
            {
                "line_id": next(line_ids),
                "file_id": file_id,
                "line": line.encode(feed.encoding),
            }
            for line in download.lines
        ]
    return tables | {
        "manifests": [
            {"manifest_id": 1, "body": manifest_body(entries_by_label.values())}
        ]
    }


def write_records(
    path: Path, records: Iterable[dict], schema: StructType = FLIGHTS
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), path)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_records(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def records_to_df(
    spark: SparkSession, records: Iterable[dict], schema: StructType = FLIGHTS
) -> DataFrame:
    return create_small_df(
        spark, ([row.get(name) for name in schema.names] for row in records), schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    return create_small_df(spark, rows, StructType.fromDDL(schema_ddl))


def data_files(folder: Path) -> dict[Path, int]:
    """Map each Parquet part file under ``folder`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*.parquet")}
