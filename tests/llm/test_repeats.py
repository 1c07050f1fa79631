"""Test substring deduplication against a brute-force reference."""

import random
from collections import defaultdict
from itertools import combinations, groupby
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm.interval_tree import find_maximal_repeats
from offblock.llm.repeats import RepeatIndex
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for masked, run in groupby(range(len(data)), mask.__getitem__)
            if masked
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        deduplicated = bytes(
            byte for byte, masked in zip(data, mask, strict=True) if not masked
        )
        results.append((doc_id, len(data), spans, deduplicated))
    return results


def make_overlapping_texts() -> list[tuple]:
    """Generate overlapping texts, with duplicates, runs and lengths near the repeat threshold."""
    rng = random.Random(4)
    passages = [generate_text(rng, 70) for _ in range(4)]

    def sample_excerpt() -> str:
        start = rng.randrange(150)
        return rng.choice(passages)[start : start + rng.randrange(30, 260)]

    texts = [
        sample_excerpt() + generate_text(rng, rng.randrange(9)) + sample_excerpt()
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *passages * 3,
        "a" * 700,
        "ab" * 300 + "c" + "ab" * 90,
        "é" * 120,
    ]
    texts += [
        "x" * 99,
        "x" * 99,
        "y" * 100,
        "y" * 100,
        "z" * 101,
        generate_text(rng, 25_000) * 2,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize(
    ("max_bucket", "broadcast_limit"), [(100_000, "10m"), (3, "10m"), (3, -1)]
)
def test_deduplication_matches_brute_force(
    spark, max_bucket, broadcast_limit, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    rows = make_overlapping_texts()
    docs = with_conflicting_columns(
        make_documents(spark, rows), "doc digest start segments"
    )
    index = RepeatIndex(docs, max_bucket=max_bucket)
    assert_same_rows(index.without_repeats(), brute_force(rows, 100))


@pytest.mark.parametrize("length", [1, 12])
def test_deduplication_is_exact_on_highly_repetitive_text(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(60)]
    index = RepeatIndex(make_documents(spark, rows), length)
    assert_same_rows(index.without_repeats(), brute_force(rows, length))


def test_deduplication_is_exact_on_documents_table(spark, small_dir):
    path = f"{small_dir}/documents.parquet"
    rows = [(row["doc_id"], row["text"]) for row in pq.read_table(path).to_pylist()]
    index = RepeatIndex(spark.read.parquet(path))
    assert_same_rows(index.without_repeats(), brute_force(rows, 100))


def test_deduplicates_very_long_texts_without_truncation(spark):
    noise = random.Random(0).randbytes(300_000).hex()
    rows = [
        (1, "a" * 5_000_000),
        (2, "word " * 1_000_000),
        (3, noise),
        (4, f"x{noise}y"),
    ]
    result = (
        RepeatIndex(make_documents(spark, rows))
        .without_repeats()
        .select("doc_id", "kept")
    )
    assert_same_rows(
        result, [(1, b"a"), (2, b"word "), (3, noise.encode()), (4, b"xy")]
    )


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_last(spark):
    text = generate_text(random.Random(5), 60)
    index = RepeatIndex(make_documents(spark, [(None, text), (7, text), (7, text)]))
    result = index.without_repeats().select("doc_id", "kept")
    assert_same_rows(result, [(None, b""), (7, text.encode()), (7, text.encode())])


def test_long_repeat_forms_one_group_with_all_occurrences(spark):
    passage = generate_text(random.Random(6), 200)
    size = len(passage.encode())
    rows = [
        (1, f"11{passage}1"),
        (2, f"2{passage}22{passage}3"),
        (3, passage),
        (4, "other"),
    ]
    groups = collect_rows(RepeatIndex(make_documents(spark, rows)).repeat_groups())
    expected_occurrences = [(1, 2), (2, 1), (2, size + 3), (3, 0)]
    assert (
        sorted(row[4:] for row in groups if row[:4] == (1, 2, size, 4))
        == expected_occurrences
    )


def test_each_group_lists_all_occurrences_of_its_substring(spark):
    rows = [row for row in make_overlapping_texts() if row[1] and len(row[1]) < 600]
    texts = {doc_id: text.encode() for doc_id, text in rows}
    groups = defaultdict(set)
    for *group_key, doc_id, start in collect_rows(
        RepeatIndex(make_documents(spark, rows)).repeat_groups()
    ):
        groups[tuple(group_key)].add((doc_id, start))
    assert len(groups) > 50
    for (doc_id, start, length, count), actual in groups.items():
        repeat = texts[doc_id][start : start + length]
        matching_texts = {id_: data for id_, data in texts.items() if repeat in data}
        positions = {
            (n, offset)
            for n, data in matching_texts.items()
            for offset in range(len(data))
        }
        assert actual == {
            (n, offset)
            for n, offset in positions
            if texts[n].startswith(repeat, offset)
        }
        assert (
            len(actual) == count > 1
            and length >= 100
            and min(actual) == (doc_id, start)
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.text("ab", max_size=5).map(str.encode)] * 2), max_size=9)
)
def test_maximal_repeats_match_brute_force(contexts):
    contexts = sorted(contexts)
    expected = set()
    for pair in combinations(contexts, 2):
        right, left = (commonprefix(sides) for sides in zip(*pair, strict=True))
        matches = [
            after.startswith(right) and before.startswith(left)
            for after, before in contexts
        ]
        if len(left) + len(right) >= 3:
            expected.add(
                (
                    len(left),
                    len(right),
                    *(i for i, is_match in enumerate(matches) if is_match),
                )
            )
    actual = find_maximal_repeats(
        [after for after, _ in contexts], [before for _, before in contexts], 3
    )
    assert sorted(
        (left, right, *sorted(group)) for left, right, group in actual
    ) == sorted(expected)
