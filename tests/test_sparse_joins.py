"""Test joins against a lookup table that is too large to broadcast but matches few rows."""

import pytest

from offblock import schemas
from offblock.operators import joins
from offblock.quality.completeness import count_column_changes
from tests.builders import make_correction, make_flight, records_to_df
from tests.comparison import assert_same_rows, collect_rows


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_sparse_join_is_exact_despite_filter_false_positives(
    spark, configure, monkeypatch, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    df = spark.range(400).selectExpr("nullif(id % 200, 7) AS key", "id")
    lookup_df = spark.range(40).selectExpr("nullif(id % 30, 3) AS key", "id AS value")
    expected = collect_rows(df.join(lookup_df, "key", how))
    assert_same_rows(joins.join_sparse(df, lookup_df, ["key"], how), expected)


def test_uncorrected_flights_are_not_shuffled(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffled_row_counts = []
    original_heavy_buckets = joins._heavy_buckets

    def spy_on_heavy_buckets(df, bucket):
        shuffled_row_counts.append(df.count())
        return original_heavy_buckets(df, bucket)

    monkeypatch.setattr(joins, "_heavy_buckets", spy_on_heavy_buckets)
    flights_df = records_to_df(
        spark, [make_flight(flightnum=flightnum) for flightnum in range(200)]
    )
    corrections_df = records_to_df(
        spark, [make_correction(1, 1, arrdelay=9)], schemas.FLIGHT_CORRECTIONS
    )
    changes_df = count_column_changes(flights_df, corrections_df).filter("changed > 0")
    assert_same_rows(changes_df, [("arrdelay", 1, 1, 0, 0)])
    assert shuffled_row_counts == [1]
