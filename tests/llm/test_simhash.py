"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from offblock.llm import simhash
from offblock.llm.byte_index import find_similar_pairs
from offblock.llm.components import EDGE_SCHEMA, connected_components
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_groups_match_brute_force(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = random.Random(14)
    texts = [*EDGE_CASE_TEXTS, "ONE", generate_text(rng, 30_000)]
    for _ in range(4):
        words = generate_text(rng, 400).split(" ")
        for _ in range(25):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[-1]] * 50
    rng.shuffle(texts)
    fingerprints = [fingerprint(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_components(ids, edges)

    docs = with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "fingerprint group node"
    )
    result = simhash.find_near_duplicates(docs).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        result, [(n, signed(fingerprints[n]), component_ids[n]) for n in ids]
    )
    assert len(set(component_ids.values())) < len(set(fingerprints))


@pytest.mark.parametrize(
    ("distance", "max_shard"), [(0, 9), (1, 9), (2, 1000), (2, 9), (3, 30)]
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, max_shard, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(distance)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(400):
        values.append(rng.choice(values) ^ 1 << rng.randrange(64))
    values = set(values)
    expected = [
        (a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= distance
    ]
    fingerprints = make_df(spark, zip(map(signed, values)), "fingerprint long")
    result = find_similar_pairs(fingerprints, distance, max_shard)
    assert set(map(frozenset, collect_rows(result))) == {
        frozenset(map(signed, pair)) for pair in expected
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_long_chains_and_hubs_are_connected_across_partitions(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(15)
    nodes = rng.sample(range(-500, 500), 600)
    edges = [(nodes[i], nodes[i + 1]) for i in range(399) if i % 150]
    edges += [(nodes[400], node) for node in nodes[401:]]
    rng.shuffle(edges)
    expected = [
        pair
        for pair in reference_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(connected_components(make_df(spark, edges, EDGE_SCHEMA)), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(random.Random(seed), 50) for seed in range(3))
    rows = [
        (5, first),
        (2, first.replace("a", "A")),
        (None, first),
        (7, second),
        (7, second),
    ]
    rows += [
        (7, "another text of that id"),
        (None, third),
        (None, third),
        (8, None),
        (9, ""),
    ]
    result = simhash.drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows), "row identity")
    )
    assert_same_rows(result, [(*rows[i], *["theirs"] * 3) for i in (1, 3, 5, 6, 8)])
