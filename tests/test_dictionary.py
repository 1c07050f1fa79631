"""Test the data dictionary of a reopened warehouse against reference counts from SQL."""

import pytest

from offblock import statements
from offblock.plans.load import FLIGHTS_TABLE
from offblock.plans.staging import (
    IMPOSSIBLE_DATES_VIEW,
    STAGING_VIEW,
    publish_staging_view,
)
from offblock.quality.dictionary import build_data_dictionary
from offblock.quality.queries import reopen_warehouse
from offblock.sources.catalog import DATABASE
from offblock.sources.tables import Table
from offblock.sources.warehouse import Warehouse
from tests.builders import make_flight, make_df, records_to_df
from tests.comparison import assert_same_rows, connect, collect_rows
from tests.scans import count_table_scans


def test_lists_all_objects_with_types_and_counts(spark, odd_dir):
    actual = collect_rows(reopen_warehouse(spark, odd_dir))
    sources = {
        name: f"FROM {name}"
        for name in ("flights", "airports", "carriers", "plane_data")
    }
    sources |= {"staged_flights": "${stage_flights}", "fact": "${build_fact}"}
    sources |= {"flights_quarantine": "${flight_rule_violations}"}
    with connect(odd_dir) as connection:
        for name, sql in sources.items():
            table = connection.sql(statements.expand_includes(sql))
            row_count, *non_null_counts = table.aggregate(
                "count(*), count(COLUMNS(*))"
            ).fetchall()[0]
            types = [
                str(dtype).lower().replace("varchar", "string") for dtype in table.types
            ]
            object_type = "view" if name == "staged_flights" else "table"
            columns = zip(table.columns, types, non_null_counts, strict=True)
            expected = {
                (name, column, object_type, dtype, row_count, row_count - n)
                for column, dtype, n in columns
            }
            assert expected <= {row[:6] for row in actual}

    row_counts = {row[0]: row[4] for row in actual}
    assert (
        row_counts["flights_clean"] + row_counts["flights_quarantine"]
        == row_counts["flights"]
    )
    assert all(row[6] for row in actual if row[0] == "staged_flights")
    assert len(actual) == 29 + 6 + 2 + 6 + 33 + 39 + 30 + 29


def test_lists_empty_objects(spark, empty_dir):
    actual = collect_rows(reopen_warehouse(spark, empty_dir))
    assert len({row[0] for row in actual}) == 8
    assert {row[4:6] for row in actual} == {(0, 0)}


def test_flight_counts_reuse_staging_view_scan(spark, warehouse):
    flights = [
        *[make_flight(tailnum=None)] * 2,
        make_flight(year=None, tailnum=""),
        make_flight(month=13),
    ]
    warehouse.replace(FLIGHTS_TABLE, records_to_df(spark, flights))
    publish_staging_view(warehouse)
    dictionary_df = build_data_dictionary(Warehouse.reopen(spark, warehouse.location))
    tailnum_counts = dictionary_df.filter("column_name = 'tailnum'").select(
        "object_name", "row_count", "null_count"
    )
    view_counts = [(STAGING_VIEW, 4, 2), (IMPOSSIBLE_DATES_VIEW, 1, 0)]
    assert_same_rows(tailnum_counts, [("flights", 4, 2), *view_counts])
    assert count_table_scans(dictionary_df) == {"flights": len(view_counts)}


@pytest.mark.parametrize(
    ("query", "counts"),
    [
        ("SELECT code FROM {} WHERE code = 'A'", (2, 0)),
        ("SELECT DISTINCT code FROM {}", (2, 1)),
        ("SELECT nullif(code, 'A') AS code FROM {}", (3, 3)),
    ],
)
def test_table_does_not_reuse_counts_from_view_that_changes_rows(
    spark, warehouse, query, counts
):
    codes = make_df(spark, zip(["A", "A", None]), "code string")
    warehouse.replace(Table("codes", codes.schema), codes)
    warehouse.define_view(
        "shown", query.format(f"{DATABASE}.codes"), {"code": "A code"}
    )
    actual = build_data_dictionary(warehouse).select(
        "object_name", "row_count", "null_count"
    )
    assert_same_rows(actual, [("codes", 3, 1), ("shown", *counts)])
