"""Test column expressions against hand-computed values and the Python standard library."""

import csv
import datetime
import math
from itertools import product

import pytest
from pyspark.sql import functions as F

from offblock.analytics.timetable import compute_local_timestamps
from offblock.functions import csv_fields, dates, geo, labels
from offblock.schemas import BIGINT, DOUBLE, STRING, struct
from tests.builders import make_flight, make_df, records_to_df
from tests.comparison import assert_same_rows, collect_rows


def make_date_or_none(year, month, day) -> datetime.date | None:
    try:
        return datetime.date(year, month, day)
    except (TypeError, ValueError, OverflowError):
        return None


@pytest.mark.parametrize("ansi", [True, False])
def test_flight_date_matches_python_datetime(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    years = [None, 0, 1, 1582, 1900, 2000, 2007, 2008, 9999, 10_000, 2**32 + 2007]
    date_parts = list(
        product(years, [None, *range(14)], [None, 0, 1, 10, 28, 29, 30, 31, 32])
    )
    df = make_df(spark, date_parts, "year long, month long, dayofmonth long")
    expected = [(*parts, make_date_or_none(*parts)) for parts in date_parts]
    assert_same_rows(df.select("*", dates.flight_date()), expected)


def test_hhmm_to_minutes_converts_only_valid_times(spark):
    expected = {0: 0, 59: 59, 100: 60, 1345: 825, 2400: 1440}
    expected |= dict.fromkeys([None, -1, 60, 1275, 2401, 830.5, 1e300])
    df = make_df(spark, [(hhmm,) for hhmm in expected], "clock double")
    assert (
        dict(collect_rows(df.select("*", dates.hhmm_to_minutes("clock")))) == expected
    )


def test_arrival_timestamps_handle_day_rollover(spark):
    def make_july_timestamp(day: int, hour: int, minute: int = 0) -> datetime.datetime:
        return datetime.datetime(2007, 7, day, hour, minute)

    cases = [
        (
            make_flight(crsdeptime=2300, crsarrtime=100),
            make_july_timestamp(2, 23),
            make_july_timestamp(3, 1),
        ),
        (
            make_flight(crsdeptime=2400, crsarrtime=200),
            make_july_timestamp(3, 0),
            make_july_timestamp(3, 2),
        ),
        (
            make_flight(crsdeptime=0, crselapsedtime=50, crsarrtime=2350),
            make_july_timestamp(2, 0),
            make_july_timestamp(1, 23, 50),
        ),
        (
            make_flight(crsdeptime=800, crselapsedtime=60, crsarrtime=2100),
            make_july_timestamp(2, 8),
            make_july_timestamp(1, 21),
        ),
        (make_flight(crselapsedtime=10_001), make_july_timestamp(2, 8), None),
        (make_flight(crsdeptime=875), None, None),
    ]
    actual = compute_local_timestamps(records_to_df(spark, [case[0] for case in cases]))
    assert_same_rows(
        actual.select("sched_dep", "sched_arr"), [case[1:] for case in cases]
    )


def test_labels_match_codes_exactly(spark):
    cases = [
        (0, "A", "No", "Carrier"),
        (1, "B", "Yes", "Weather"),
        (2, "C", "Unknown", "NAS"),
        (None, "D", "Unknown", "Security"),
        *((-1, code, "Unknown", "Unknown") for code in ("E", "a", " B", "", None)),
    ]
    df = make_df(spark, [case[:2] for case in cases], "flag long, code string")
    actual = df.select(
        "*", labels.flag_label("flag"), labels.cancellation_reason("code")
    )
    assert_same_rows(actual, cases)


def test_great_circle_distances(spark):
    miles_per_degree = math.pi * geo.EARTH_RADIUS_MILES / 180
    cases = [
        ((0, 0), (90, 0), 90 * miles_per_degree),
        ((0, 179.5), (0, -179.5), miles_per_degree),
        ((0, 0), (0, 180), 180 * miles_per_degree),
        ((12.3, 45.6), (12.3, 45.6), 0.0),
        ((0, 0), None, None),
    ]
    point_type = "struct<lat double, long double>"
    endpoints = make_df(
        spark, [case[:2] for case in cases], f"start {point_type}, end {point_type}"
    )
    distances = endpoints.select(geo.great_circle_miles(F.col("start"), F.col("end")))
    assert_same_rows(distances, [case[2:] for case in cases])


def test_fields_are_cast_strictly(spark):
    cases = [
        (" +2 ", 2, 2.0),
        ("4.00", 4, 4.0),
        ("-4.5", None, -4.5),
        ("9223372036854775807", 2**63 - 1, 2.0**63),
        ("9223372036854775808", None, 2.0**63),
        *((text, None, None) for text in ("1e3", "7d", "Infinity", "4.", ".5")),
        *((text, None, None) for text in ("\t3", "3\n", " NA")),
    ]
    expected = [(*case, case[0]) for case in cases]
    expected += [(token, None, None, None) for token in csv_fields.NULL_TOKENS]
    fields = make_df(spark, [case[:1] for case in expected], "field string")
    cast_exprs = [
        csv_fields.typed_value("field", dtype) for dtype in (BIGINT, DOUBLE, STRING)
    ]
    assert_same_rows(fields.selectExpr("field", *cast_exprs), expected)


def test_quoted_field_parsing_matches_csv_module(spark):
    valid_lines = [
        "a,b",
        ",",
        '"a,b",c',
        '"say ""hi""",""',
        'é\\,""""',
        '"' + 'x""' * 40_000 + '"',
    ]
    malformed_lines = ['a"b', '"open', '"a"b,c', ' "a"']
    lines = make_df(
        spark, [(line,) for line in valid_lines + malformed_lines], "line string"
    )
    fields_expr = f"if({csv_fields.is_well_quoted('line')}, {csv_fields.quoted_fields('line')}, NULL)"
    expected = dict(
        zip(valid_lines, csv.reader(valid_lines), strict=True)
    ) | dict.fromkeys(malformed_lines)
    assert dict(collect_rows(lines.selectExpr("line", fields_expr))) == expected


def test_simple_line_fast_path_matches_strict_parsing(spark):
    schema = struct(whole=BIGINT, text=STRING, number=DOUBLE)
    tokens = [
        *csv_fields.NULL_TOKENS,
        "0",
        "-0",
        "007",
        "-",
        "4.5",
        "9" * 15,
        "9" * 19,
        "1E3",
        "7D",
    ]
    tokens += ["NAN", "NULLS", "Inf", "#", " 1", '"a"']
    rows = [*product(tokens, ["x"], tokens), *product(["1"], tokens, ["1"])]
    fields = make_df(spark, rows, "a string, b string, c string")
    lines = fields.withColumn("line", F.concat_ws(",", *"abc"))
    simple_lines = lines.filter(
        csv_fields.matches("line", csv_fields.build_simple_line_pattern(schema))
    )
    cast_exprs = map(csv_fields.typed_value, "abc", (BIGINT, STRING, DOUBLE))
    expected = collect_rows(simple_lines.selectExpr("line", *cast_exprs))
    assert len(expected) > 50
    actual = simple_lines.selectExpr(
        "line", f"{csv_fields.parse_simple_line('line', schema)} AS read"
    )
    assert_same_rows(actual.select("line", "read.*"), expected)
