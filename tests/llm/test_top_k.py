"""Test pruned top-k search against brute-force scoring of every pair."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from offblock.llm import top_k
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(map(int.__mul__, query, x)), n) for n, x in rows if n != query_id
        )
        results += [
            (query_id, i + 1, n, -score) for i, (score, n) in enumerate(scores[:k])
        ]
    return results


@pytest.mark.parametrize(("width", "spread"), [(64, 100), (21, 1), (5, 10**8)])
def test_top_k_matches_brute_force(spark, width, spread):
    rng = random.Random(width)

    def generate_vector() -> list[int]:
        bound = rng.randint(1, spread)
        return [
            rng.randint(-bound, bound) for _ in range(width - rng.choice([0, 0, 0, 3]))
        ]

    shared_vector = generate_vector()
    rows = [(n, generate_vector() if n % 3 else shared_vector) for n in range(-50, 500)]
    rows += [(510, []), (520, [0] * width), rows[0], rows[1]]
    invalid_rows = [
        (None, shared_vector),
        (600, None),
        (610, [1, None]),
        (620, [2**40]),
    ]
    vectors = with_conflicting_columns(
        make_df(spark, rows + invalid_rows, VECTORS_SCHEMA), "row block tile score"
    )
    result = top_k.top_k(
        vectors.filter("vec_id % 10 = 0"), vectors, 5, (16, 4, 2), 25, 200
    )
    assert_same_rows(
        result, brute_force([row for row in rows if row[0] % 10 == 0], rows, 5)
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors = make_df(spark, [(1, [1]), (2, [-3]), (3, [-3])], VECTORS_SCHEMA)
    result = top_k.top_k(vectors.filter("vec_id = 1"), vectors, 5)
    assert_same_rows(result, [(1, 1, 2, -3), (1, 2, 3, -3)])
    assert top_k.top_k(vectors, vectors.limit(0), 5).isEmpty()


def test_finer_segments_give_tighter_lower_bounds():
    left, right = np.random.default_rng(13).integers(-99, 99, (2, 300, 64))
    bounds = [
        (
            (top_k.segment_statistics(left, n) - top_k.segment_statistics(right, n))
            ** 2
        ).sum(axis=1)
        for n in (16, 4, 2, 1)
    ]
    assert (np.diff(bounds, axis=0) > -1e-6).all()
    assert np.allclose(bounds[-1], ((left - right) ** 2).sum(axis=1))


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = [0.999, -0.001, None, float("nan"), float("-inf"), 3e38]
    result = make_df(spark, [(values,)], "x array<float>").select(
        top_k.quantize(F.col("x"), 256)
    )
    assert_same_rows(result, [([255, -1, None, None, None, None],)])
