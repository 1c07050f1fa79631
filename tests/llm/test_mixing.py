"""Test source mixing against hand-computed targets and check sampling accuracy."""

import random
from collections import Counter, defaultdict

import pytest

from offblock.llm import mixing
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, split_words

DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS = mixing.cyclic_weights([5, 2, 1])


def test_redistributes_excess_until_targets_are_within_caps(spark):
    sizes = {"Z": 10, "a": 100, "Ａ": 300, "\U0001f600": 0, None: 590}
    rows = [(n, source, "w " * size) for n, (source, size) in enumerate(sizes.items())]
    plan_df = mixing.plan_mix(
        make_df(spark, rows, DOCS_SCHEMA), WEIGHTS, budget=1.5, max_epochs=2
    )
    remaining_budget = 1500 - 20 - 200
    targets = [20.0, 200.0, remaining_budget / 3, 0.0, remaining_budget * 2 / 3]
    expected = zip(sizes, sizes.values(), targets, strict=True)
    assert_same_rows(plan_df.select("source", "source_size", "target"), expected)


def test_sampling_approximates_targets_and_is_deterministic(spark, configure):
    rng = random.Random(16)
    sources = ["hot", "hot", "hot", "a", "b", "c", "d", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *("w " * rng.choice([7, rng.randrange(90)]) for _ in range(1500)),
    ]
    rows = [(n, rng.choice(sources), text) for n, text in enumerate(texts)]
    rows += [rows[30]] * 20 + [(None, "a", "no id"), (-1, "long", "w " * 200_000)]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "size rank cell row"
    )
    plan_df = mixing.plan_mix(docs_df, WEIGHTS, budget=0.3, max_epochs=2)

    by_source = defaultdict(list)
    for row in plan_df.collect():
        assert row.size == len(split_words(row.text))
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == len(rows)
    for source_rows in by_source.values():
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert all(abs(row.copies - sampling_rate) < 1 for row in source_rows)
        assert sum(row.copies for row in source_rows) == pytest.approx(
            sampling_rate * len(source_rows), abs=1
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert sampled_size == pytest.approx(
            source_rows[0].target, abs=max(row.size for row in source_rows)
        )

    first_run = collect_rows(plan_df)
    configure("spark.sql.shuffle.partitions", 17)
    assert_same_rows(
        mixing.plan_mix(docs_df.repartition(5), WEIGHTS, 0.3, 2), first_run
    )
    assert set(collect_rows(mixing.plan_mix(docs_df, WEIGHTS, 0.3, 2, seed=1))) != set(
        first_run
    )


def test_mix_upsamples_and_downsamples_whole_rows(spark):
    rows = [(n, "abc"[n % 3], "two words") for n in range(30)]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "copies original"
    )
    mixed_df = mixing.mix_sources(
        docs_df, mixing.named_weights({"a": 5, "b": 1}), 1, max_epochs=4
    )
    assert mixed_df.columns == docs_df.columns
    assert set(collect_rows(mixed_df)) <= set(collect_rows(docs_df))
    assert Counter(row[1] for row in collect_rows(mixed_df)) == {"a": 25, "b": 5}


def test_caps_every_source_when_budget_exceeds_capacity(spark):
    docs_df = make_df(
        spark, [(1, "a", "x"), (2, "b", "x y"), (3, "c", None)], DOCS_SCHEMA
    )
    plan_df = mixing.plan_mix(docs_df, WEIGHTS, budget=9, max_epochs=2)
    assert_same_rows(plan_df.select("target", "copies"), [(2.0, 2), (4.0, 2), (0.0, 0)])
