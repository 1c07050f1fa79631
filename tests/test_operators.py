"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from offblock.operators.correlation import correlate
from offblock.operators.joins import join_lookup
from offblock.operators.kmeans import refine_clusters
from offblock.operators.range_counts import count_range_matches
from offblock.operators.sampling import stratified_sample
from offblock.operators.windows import (
    number_rows,
    with_sliding_aggregates,
    with_running_total,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_non_broadcast_lookup_join_matches_plain_join(spark, configure, how):
    keys = [1] * 50 + [None] * 20 + list(range(10))
    df = make_df(spark, enumerate(keys), "id long, key long")
    lookup_rows = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")]
    lookup_df = make_df(spark, lookup_rows, "key long, detail string")
    expected = collect_rows(df.join(lookup_df, "key", how))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, expected)


def test_key_missing_from_skew_estimate_still_joins(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = join_lookup(
        spark.range(5), spark.range(4), ["id"], "inner", weigh=spark.range(1)
    )
    assert_same_rows(joined_df, zip(range(4)))


def test_skewed_join_key_is_spread_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    df = spark.range(0, 9000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_lookup(df, spark.range(9000).toDF("key"), ["key"])
    max_partition_size = max(
        size
        for _, size in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    )
    assert max_partition_size < 1500


@pytest.mark.parametrize("span", [(-3, 3), (-20, -1), (0, 0), (2, 9)])
def test_sliding_sums_span_block_boundaries(spark, span):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), rng.randrange(-30, 30), n) for n in range(80)]

    def sum_window(group: str, position: int) -> int | None:
        values = [
            n for g, p, n in rows if g == group and span[0] <= p - position <= span[1]
        ]
        return sum(values) if values else None

    df = make_df(spark, rows, "g string, p long, n long")
    totals_df = with_sliding_aggregates(
        df, ["g"], F.col("p"), span, {"total": F.sum("n")}, block_size=7
    )
    assert_same_rows(totals_df, [(*row, sum_window(*row[:2])) for row in rows])


def test_rows_are_numbered_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    values = random.Random(3).sample(range(-500, 500), 100)
    numbered_df, row_count = number_rows(
        make_df(spark, zip(values), "v long"), ["v"], "place"
    )
    assert row_count == 100
    assert_same_rows(numbered_df.select("place", "v"), enumerate(sorted(values)))


def test_running_total_spreads_skewed_group_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 12)
    rows = [
        ("heavy" if n % 10 else [None, "light"][n % 20 // 10], n, n % 7)
        for n in range(1200)
    ]
    random.Random(8).shuffle(rows)
    totals, expected = Counter(), []
    for group, position, amount in sorted(rows, key=lambda row: row[1]):
        totals[group] += amount
        expected.append((group, position, totals[group]))

    df = make_df(spark, rows, "g string, p long, n long")
    totals_df = with_running_total(df, "n", ["g"], ["p"], "so_far")
    actual = collect_rows(
        totals_df.select("g", "p", "so_far", "total", F.spark_partition_id())
    )
    assert Counter(row[:4] for row in actual) == Counter(
        (*row, totals[row[0]]) for row in expected
    )
    assert max(Counter(row[4] for row in actual).values()) < len(rows) / 2


@pytest.mark.parametrize("cell_rows", [30, 1000])
def test_range_counts_match_brute_force_join(spark, configure, cell_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    rng = random.Random(4)

    def make_random_row() -> tuple:
        level = rng.choice([-np.inf, 0.0, 1.5, 2.0, 7.0, np.inf])
        position = rng.randrange(-1500, 1500)
        return (
            rng.choice("ab"),
            rng.choice("xyz"),
            level,
            rng.choice([1, 1000]),
            position,
        )

    points = [make_random_row() for _ in range(300)]
    probes = [
        (*row, row[-1] + rng.choice([0, 135, 2500]), probe_id)
        for probe_id, row in enumerate(
            [*points[:20], *(make_random_row() for _ in range(100))]
        )
    ]
    expected = []
    for group, tag, level, weight, start, end, probe_id in probes:
        matches = [
            p for p in points if p[0] == group and p[1] != tag and start <= p[4] <= end
        ]
        if matches:
            at_or_above_count = sum(p[3] for p in matches if p[2] >= level)
            expected.append(
                (
                    probe_id,
                    weight * sum(p[3] for p in matches),
                    weight * at_or_above_count,
                )
            )

    common_schema = "g string, tag string, level double, copies long"
    counts_df = count_range_matches(
        make_df(spark, probes, f"{common_schema}, first long, last long, number long"),
        make_df(spark, points, f"{common_schema}, position long"),
        ["g"],
        by=["number"],
        cell_rows=cell_rows,
    )
    assert_same_rows(counts_df, expected)


def test_blockwise_correlations_match_numpy(spark):
    rng = random.Random(5)
    series = {
        name: {day: rng.gauss(100, 5) for day in rng.sample(range(30), 18)}
        for name in ["a", "B", "b ", "é", "Ａ", "\U0001f6eb", ""]
    }
    series["flat"] = dict.fromkeys(range(30), 0.1)
    series["flat where shared"] = dict.fromkeys(range(30), 1 / 3) | {40: 9.0}
    series["short"] = {1: 1.0, 2: 2.0}
    expected = []
    for a, b in combinations(sorted(series), 2):
        common_days = list(series[a].keys() & series[b].keys())
        if len(common_days) >= 10:
            x, y = ([series[name][day] for day in common_days] for name in (a, b))
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            expected.append(
                (
                    a,
                    b,
                    len(common_days),
                    float(np.corrcoef(x, y)[0, 1]) if has_variance else None,
                )
            )

    rows = [
        (name, *point) for name, points in series.items() for point in points.items()
    ]
    observations_df = make_df(spark, rows, "series string, position int, value double")
    assert_same_rows(correlate(observations_df, 10, series_per_block=3), expected)


@pytest.mark.parametrize(("different", "clusters"), [(1, 1), (3, 3), (9, 4)])
def test_kmeans_maximizes_non_empty_clusters(spark, different, clusters):
    rows = [([float(n % different), 0.1], 0) for n in range(18)]
    actual = collect_rows(
        refine_clusters(make_df(spark, rows, "features array<double>, cluster long"), 4)
    )
    assert {cluster for _, cluster in actual} == set(range(clusters))
    assert len({(features[0], cluster) for features, cluster in actual}) == different


def test_stratified_sample_has_exact_sizes_and_is_order_independent(spark):
    rows = (
        [("a", n) for n in range(95)]
        + [("a", -1)] * 100
        + [(None, None)] * 11
        + [("A", 1)]
    )
    df = make_df(spark, rows, "kind string, n long")
    sample = collect_rows(stratified_sample(df, ["kind"], one_in=10))

    assert Counter((kind, weight) for kind, _, weight in sample) == {
        ("a", 195 / 20): 20,
        (None, 5.5): 2,
        ("A", 1.0): 1,
    }
    sample_counts = Counter(row[:2] for row in sample)
    assert sample_counts <= Counter(rows)
    assert sample_counts["a", -1] in (10, 11)

    reordered_df = make_df(spark, reversed(rows), "kind string, n long").repartition(5)
    assert_same_rows(stratified_sample(reordered_df, ["kind"], one_in=10), sample)
