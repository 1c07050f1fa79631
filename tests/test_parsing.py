"""Fuzz-test CSV line and JSON manifest parsing against pure-Python reference parsers.

The input is synthetic and randomly corrupted.
"""

import json
import random
import re
from decimal import Decimal

from offblock import schemas
from offblock.functions.csv_fields import NULL_TOKENS
from offblock.plans import catalogue
from offblock.plans.ingest import ingest_years
from offblock.session import create_small_df
from offblock.sources.dataset import Dataset
from offblock.sources.feeds import FLIGHT_FEED
from offblock.sources.landing import TableLandingZone
from tests.builders import (
    FLIGHT_HEADER,
    Download,
    csv_line,
    make_flight,
    landed_tables,
    manifest_body,
    manifest_entry,
    write_tables,
)
from tests.comparison import assert_same_rows


def corrupt_text(rng: random.Random, text: str, tokens: list[str]) -> str:
    for _ in range(rng.choice([0, 1, 1, 2])):
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(tokens)
            + text[offset + rng.choice([0, 0, 1, 3, 500]) :]
        )
    return text


def parse_line(line: str, header: str) -> tuple[str | None, str | None, list]:
    """Parse a CSV line into (reject reason, invalid column, values), with no values if rejected."""
    names = header.lower().split(",")
    fields = line.split(",")
    if len(fields) > len(names):
        return "surplus_fields", None, []
    fields += [""] * (len(names) - len(fields))
    values = []
    for column in schemas.FLIGHTS:
        field = fields[names.index(column.name)] if column.name in names else ""
        if field in NULL_TOKENS:
            values.append(None)
        elif column.dataType == schemas.STRING:
            values.append(field)
        elif not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", field):
            return "bad_number", column.name, []
        elif column.dataType == schemas.DOUBLE:
            values.append(float(field))
        elif (number := Decimal(field)) == int(number) and -(2**63) <= number < 2**63:
            values.append(int(number))
        else:
            return "bad_number", column.name, []
    return None, None, values


def test_corrupted_lines_are_parsed_or_quarantined(spark, tmp_path, lake):
    rng = random.Random(8)
    tokens = [
        *' ,,.-+"\\#\t\r\x00\x1a\x85\xa0\xffeEdD07',
        "",
        ".0",
        "9" * 17,
        *NULL_TOKENS,
    ]
    shuffled_header = ",".join(
        rng.sample([*schemas.FLIGHT_COLUMNS, "remarks", "ORIGIN"], 27)
    )
    headers = {
        2001: FLIGHT_HEADER.upper(),
        2002: shuffled_header,
        2003: "TailNum",
        2004: "",
    }
    downloads, accepted, rejected = [], [], []
    for year, header in headers.items():
        lines = [
            corrupt_text(rng, csv_line(make_flight(), header), tokens)
            for _ in range(1500)
        ]
        downloads.append(Download(f"{year}.csv.bz2", lines, header))
        for line in filter(None, lines):
            reason, column, values = parse_line(line, header)
            if reason:
                rejected.append((year, reason, column, line))
            else:
                accepted.append((year, *values))

    data_dir = write_tables(tmp_path, landed_tables(*downloads))
    ingest_years(lake, TableLandingZone(Dataset(spark, data_dir)), headers)
    assert_same_rows(lake.quarantine(FLIGHT_FEED).drop("file_id", "label"), rejected)
    assert_same_rows(lake.accepted(FLIGHT_FEED), accepted)


def test_corrupted_manifests_are_catalogued_or_reported_unreadable(spark, warehouse):
    rng = random.Random(9)
    tokens = [*"{}[],:\"'\\ \n\t\x00é0-./", "", "null", "//", "\\u00e9", "\\x"]
    valid_body = manifest_body(
        [manifest_entry("a", "id/1"), manifest_entry("b", "id/2")]
    )
    bodies = [corrupt_text(rng, valid_body, tokens) for _ in range(2000)]
    suffixes = [
        '],"x":[',
        '],"closed":true} junk',
        "]",
        ",1",
        ',"x"]',
        "] junk",
        ',"',
        " ",
    ]
    bodies += [valid_body + suffix for suffix in suffixes]
    entries, unreadable = [], []
    for manifest_id, body in enumerate(bodies):
        try:
            files = json.loads(body)["datasetVersion"]["files"]
        except json.JSONDecodeError:
            unreadable.append((manifest_id, "invalid_json"))
        except (KeyError, TypeError):
            unreadable.append((manifest_id, "no_file_list"))
        else:
            entries += [
                (manifest_id, entry_no, file.get("label"))
                for entry_no, file in enumerate(files, 1)
            ]

    catalogue.publish_catalogue(
        warehouse, create_small_df(spark, enumerate(bodies), schemas.MANIFESTS)
    )
    assert_same_rows(warehouse.read(catalogue.UNREADABLE_MANIFESTS), unreadable)
    catalogue_df = warehouse.read(catalogue.CATALOGUE).select(
        "manifest_id", "entry_no", "label"
    )
    assert_same_rows(catalogue_df, entries)
