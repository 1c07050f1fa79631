"""Edge-case input tables, skewed so that duplicates of one flight make up a third of all flights.

All data is synthetic, and much of it is deliberately corrupted to cover data quality issues.
"""

import datetime
import json
import random

from offblock.schemas import DELAY_CAUSES, FLIGHT_COLUMNS
from tests.builders import (
    FLIGHT_HEADER,
    Download,
    make_correction,
    csv_line,
    make_flight,
    landed_tables,
    manifest_body,
    manifest_entry,
)

MAX_BIGINT = 2**63 - 1

_AIRPORTS = ["AAA", "AAA", "AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]
_EDGE_CASE_CODES = ["aaa", "AAA ", "", "Ärø", "\U0001f6eb", "Ａ", "ZZZ", "DT1", "DT2"]
_EDGE_CASE_TIMES = [-1, 0, 60, 1275, 2359, 2400, 2401]
_EDGE_CASE_MINUTES = [-0.0, 0.5, -7.5, 14.999, 15.0, -1440.0, 10_000.5, 10_001.0, 1e6]

_EDGE_CASE_VALUES = {
    "year": [0, -5, 10_000, MAX_BIGINT],
    "month": [0, 13, -1, MAX_BIGINT],
    "dayofmonth": [0, 31, 32, MAX_BIGINT],
    "dayofweek": [0, 3, 8],
    "deptime": [*_EDGE_CASE_TIMES, 830.5, 1e300],
    "crsdeptime": [*_EDGE_CASE_TIMES, MAX_BIGINT, -MAX_BIGINT - 1],
    "arrtime": [*_EDGE_CASE_TIMES, 830.5],
    "crsarrtime": [*_EDGE_CASE_TIMES, MAX_BIGINT],
    "uniquecarrier": ["xa", "XA ", "", "NA", "Q=1", "it's"],
    "flightnum": [0, MAX_BIGINT, MAX_BIGINT - 1],
    "tailnum": ["UNKNOWN", "unknown", "", "næ1", " N1"],
    "origin": _EDGE_CASE_CODES,
    "dest": [*_EDGE_CASE_CODES, "AAA"],
    "distance": [0, -3, 10**6],
    "cancelled": [1, 2, -1],
    "cancellationcode": ["A", "a", " B", "E", ""],
    "diverted": [1, 2],
}

# Start dates of ranges that cross month and year boundaries and recur a year later.
_PERIOD_START_DATES = [(2006, 6, 26), (2006, 12, 27), (2007, 6, 26), (2007, 12, 27)]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    flights = _generate_flights(rng)
    return {
        "flights": flights,
        "flight_corrections": _generate_corrections(rng, flights),
        **_build_dimensions(),
        **_generate_raw_tables(rng, flights),
    }


def _minutes_to_hhmm(minutes: float) -> int:
    return int(minutes // 60 % 24 * 100 + minutes % 60)


def _make_rotation(rng: random.Random, day: datetime.date, aircraft: int) -> list[dict]:
    """Build one aircraft's daily legs on a fixed route, propagating delays from leg to leg."""
    schedule_rng = random.Random(aircraft)
    legs, origin, scheduled_dep, delay = (
        [],
        schedule_rng.choice(_AIRPORTS),
        330 + 35 * aircraft,
        0,
    )
    for leg_index in range(5):
        dest = schedule_rng.choice([code for code in _AIRPORTS if code != origin])
        duration = schedule_rng.randrange(50, 160)
        depdelay = delay // 2 + rng.choice([-3, 0, 0, 4, 15, 40])
        delay = depdelay + rng.randrange(-8, 12)
        taxiout = rng.randrange(8, 25)
        leg = make_flight(
            year=day.year,
            month=day.month,
            dayofmonth=day.day,
            dayofweek=day.isoweekday(),
            crsdeptime=_minutes_to_hhmm(scheduled_dep),
            crsarrtime=_minutes_to_hhmm(
                scheduled_dep + duration + schedule_rng.choice([-120, 0, 0, 60])
            ),
            crselapsedtime=duration,
            actualelapsedtime=duration + delay - depdelay,
            airtime=duration + delay - depdelay - taxiout - 5,
            taxiout=taxiout,
            depdelay=depdelay,
            arrdelay=delay,
            uniquecarrier=["XA", "XB", "XC"][aircraft % 3],
            flightnum=aircraft // 6 * 10 + leg_index,
            tailnum=f"N{aircraft}",
            origin=origin,
            dest=dest,
            distance=duration * 7,
        )
        if delay >= 15 and day.year > 2006:
            leg |= dict.fromkeys(DELAY_CAUSES.values(), 0) | {
                "lateaircraftdelay": delay
            }
        if rng.random() < (0.4 if day.day == 1 else 0.02):
            leg |= {"cancelled": 1, "cancellationcode": rng.choice("ABBCD")}
            leg |= dict.fromkeys(["deptime", "arrtime", "depdelay", "arrdelay"])
        legs.append(leg)
        origin, scheduled_dep = dest, scheduled_dep + duration + 45
    return legs


def _corrupt_record(rng: random.Random, record: dict) -> dict:
    corrupt_columns = [name for name in FLIGHT_COLUMNS if rng.random() < 0.015]
    return record | {
        n: rng.choice([None, *_EDGE_CASE_VALUES.get(n, _EDGE_CASE_MINUTES)])
        for n in corrupt_columns
    }


def _generate_flights(rng: random.Random) -> list[dict]:
    days = [
        datetime.date(*start) + datetime.timedelta(n)
        for start in _PERIOD_START_DATES
        for n in range(9)
    ]
    legs = [
        leg
        for day in days
        for plane in range(10)
        for leg in _make_rotation(rng, day, plane)
    ]
    flights = [_corrupt_record(rng, leg) for leg in legs] + rng.sample(legs, 20)
    flights += [
        dict.fromkeys(FLIGHT_COLUMNS),
        make_flight(year=2008, month=2, dayofmonth=29),
        make_flight(year=2007, month=2, dayofmonth=29),
        make_flight(year=1989, tailnum=None),
        make_flight(
            year=2006, month=12, dayofmonth=31, crsdeptime=2400, crsarrtime=2400
        ),
        make_flight(crsdeptime=800, crselapsedtime=60, crsarrtime=2100),
        make_flight(origin="DT1", dest="DT2"),
        make_flight(origin="DT2", dest="DT1", depdelay=60),
        make_flight(origin="NP1", dest="NP2", uniquecarrier="XB"),
        make_flight(origin="NP2", dest="NP1", uniquecarrier="XB"),
    ]
    flights += [make_flight(depdelay=20, arrdelay=20)] * (len(flights) // 2)
    rng.shuffle(flights)
    return flights


def _generate_corrections(rng: random.Random, flights: list[dict]) -> list[dict]:
    target_flights = rng.sample(flights, 40)
    target_flights += [
        make_flight(flightnum=777),
        make_flight(year=2005, month=3),
        make_flight(month=2, dayofmonth=30),
        make_flight(origin=None),
        make_flight(flightnum=None),
    ]
    versions = [
        row | {"arrdelay": rng.choice([None, 1, 99])} for row in target_flights * 2
    ]
    ids = rng.sample(range(1000), len(versions))
    corrections = [
        make_correction(n, rng.randrange(3), **row)
        for n, row in zip(ids, versions, strict=True)
    ]
    return corrections + rng.sample(corrections, 20)


def _build_dimensions() -> dict[str, list[dict]]:
    airports = [
        ("AAA", "Alder", "Zeno", 40.0, -100.0),
        ("AAA", "Alder", "Zeno", 40.0, -100.0),
        ("BBB", "Birch", "Yarm", 40.5, -100.5),
        ("BBB", "Birch North", "Ébène", 40.5, -101.0),
        ("CCC", "Cedar", "Zeno", 95.0, -90.0),
        ("DDD", None, None, None, None),
        ("EEE", "Elm", "yarm", 33.0, -84.0),
        ("DT1", "West of the line", "Isle", 10.0, 179.9),
        ("DT2", "East of the line", "Isle", 10.0, -179.9),
        ("NP1", "Pole one", "Ice", 89.7, 0.0),
        ("NP2", "Pole two", "Floe", 89.7, 180.0),
        ("fff ", "Fir", "Xan", 35.0, -80.0),
        ("UNU", "Unused", "Wick", 1.0, 1.0),
        ("UNU", "Unused", "Wick", 1.0, 1.0),
        (None, "Nameless", "Vale", 0.0, 0.0),
    ]
    carriers = [
        ("XA", "Zed Air"),
        ("XA", "Able Air"),
        ("XB", None),
        (None, "None"),
        ("", ""),
    ]
    planes = [
        (f"N{n}", "Trust", ["ACME", "Acme", None][n % 3], "Jet") for n in (*range(8), 2)
    ]
    planes += [(None, "Trust", "ACME", "Jet"), ("UNKNOWN", None, None, None)]

    def to_records(columns: str, rows: list[tuple]) -> list[dict]:
        return [dict(zip(columns.split(), row, strict=True)) for row in rows]

    return {
        "airports": to_records("iata airport city lat long", airports),
        "carriers": to_records("code description", carriers),
        "plane_data": to_records("tailnum type manufacturer engine_type", planes),
    }


def _build_edge_case_flight_lines() -> list[str]:
    numbers = [
        " 3 ",
        "+2",
        "4.0",
        "4.5",
        "4.",
        ".5",
        "-0",
        "1e3",
        "7d",
        "0x1F",
        "Infinity",
        "\t3",
    ]
    numbers += [
        "3\r",
        "- 3",
        " NA",
        "na",
        "N/A",
        "²",
        str(MAX_BIGINT),
        str(MAX_BIGINT + 1),
        "007",
    ]
    texts = [
        "Næ\xff\x85",
        '"N1',
        "N\\",
        " ",
        "null",
        "Null",
        "N\x00",
        "N\r1",
        "x" * 30_000,
    ]
    return [
        *(csv_line(make_flight(flightnum=number)) for number in numbers),
        *(csv_line(make_flight(arrdelay=number)) for number in numbers),
        *(csv_line(make_flight(tailnum=text)) for text in texts),
        csv_line(make_flight(month="x", taxiin="y")),
        csv_line(make_flight()) + ",",
        csv_line(make_flight(year="x")) + ",surplus",
        csv_line(make_flight()) + "\r",
        FLIGHT_HEADER,
        "2007,7",
        "#2007,7",
        ",,,",
        "",
        " ",
    ]


def _generate_downloads(rng: random.Random, flights: list[dict]) -> list[Download]:
    def make_yearly_download(label: str, header: str = FLIGHT_HEADER) -> Download:
        lines = [csv_line(record, header) for record in rng.sample(flights, 30)]
        return Download(label, lines, header)

    return [
        make_yearly_download(
            "1987.csv.bz2", "Month,YEAR,Origin,remarks,month,DayofMonth"
        ),
        make_yearly_download("1998.csv.bz2"),
        Download("1999.csv.bz2", []),
        make_yearly_download("2005.csv.bz2"),
        Download("2005.csv.bz2", ["x", ""]),
        make_yearly_download("2006.csv.bz2"),
        make_yearly_download("2006.csv.bz2", ",".join(reversed(FLIGHT_COLUMNS))),
        Download("2007.csv.bz2", _build_edge_case_flight_lines()),
        make_yearly_download("2009.csv.bz2"),
        make_yearly_download("2008.CSV.BZ2"),
        Download(
            "airports.csv", ["OLD,Stale,,,1,1"], "iata,airport,city,country,lat,long"
        ),
        Download(
            "airports.csv",
            [
                "Alder,AAA,Zeno,40,-100",
                '"Birch, ""the big one""",BBB,Ébène," 40.5",+1',
                "Elm,EEE,yarm,33.0,-84.0",
                '"NA","",  ,NULL',
                "New,FFF",
                "Bad,BAD,Town,north,1",
                'Bad"quote,BAD',
                '"Open,BAD',
                '"Trailing" ,BAD',
                "Long,BAD,Town,1,1,surplus",
                "",
            ],
            "Airport,IATA,city,lat,long",
        ),
        Download(
            "carriers.csv",
            [
                "XA,Zed Air",
                "XA,Able Air",
                "NA,North Air",
                "007, Bond ",
                '""',
                " ",
                "a\\,b",
                "a,b,",
            ],
            "Code,Description",
        ),
        Download(
            "plane-data.csv",
            ["N1", "N2,Trust,ACME,B1,Fixed,Jet", "N2,Trust", ",,,,,", ",,,,,,"],
            "tailnum,type,manufacturer,model,aircraft_type,engine_type",
        ),
    ]


def _generate_raw_tables(
    rng: random.Random, flights: list[dict]
) -> dict[str, list[dict]]:
    tables = landed_tables(*_generate_downloads(rng, flights))
    tables["flight_lines"].append({"line_id": -1, "file_id": 404, "line": b"2007"})
    current_entries = json.loads(tables["manifests"][0]["body"])["datasetVersion"][
        "files"
    ]
    for entry in current_entries:
        entry["dataFile"] |= {"filesize": 10, "md5": rng.choice(["ab", "ab", None])}
    for file in tables["landed_files"]:
        file |= {
            "filesize": rng.choice([10, 10, 9, None]),
            "md5": rng.choice(["AB", "cd"]),
        }
    current_entries += [
        manifest_entry("2006.csv.bz2", "id/6"),
        manifest_entry("2001.csv.bz2", "never landed"),
        manifest_entry("2002.csv.bz2", None),
    ]
    metadata = {
        "description": 'a "b"\né',
        "restricted": True,
        "categories": ["x", None],
    }
    edge_case_entries = [
        manifest_entry("1987.csv.bz2", None, creationDate="2008-02-30")
        | {"categories": []},
        manifest_entry("1987.csv.bz2", "id/1", creationDate="2008-10-06", id=3)
        | metadata,
        manifest_entry(
            "Airports.csv", "id/2", creationDate="2008-1-6", checksum={"type": "MD5"}
        ),
        manifest_entry(None, "id/3", creationDate="2008-10-06T10:00"),
        {"label": "carriers.csv"},
        None,
    ]
    valid_body = manifest_body(current_entries)
    bodies = [
        manifest_body(edge_case_entries),
        valid_body[:-2],
        manifest_body(reversed(current_entries)),
        valid_body + " and more",
        valid_body + valid_body,
        valid_body.replace('"', "'"),
        f"[{valid_body}]",
        '{"status": "ERROR"}',
        '{"datasetVersion": {"files": null}}',
        "",
        "null",
        manifest_body([]),
        manifest_body(edge_case_entries),
        valid_body,
    ]
    history = [{"manifest_id": 3 * i, "body": body} for i, body in enumerate(bodies)]
    return tables | {"manifests": rng.sample(history, len(history))}
