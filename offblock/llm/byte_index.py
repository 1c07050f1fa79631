"""Find near-duplicate 64-bit fingerprints using an inverted index of their bytes.

Two fingerprints within Hamming distance d match in at least 8 - d of their 8 byte positions.
An index from (position, byte) to fingerprints counts the matching bytes for each pair. Only pairs
that meet this threshold are compared bit by bit.

In a global index, each posting list would hold 1/256 of the corpus. The index is therefore split
into shards of fingerprints that match on all but d + 2 positions, using enough position sets that
every similar pair shares a shard. Oversized shards are split on one more byte, which bounds their
posting lists at 256^d fingerprints for any corpus.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.batches import sizes_to_offsets, concat_ranges, find_run_starts
from offblock.llm.components import EDGE_SCHEMA
from offblock.llm.steps import materialize

_PAIRS_PER_BATCH = 1 << 20


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, max_shard_size: int = 1000
) -> DataFrame:
    """Return (``node``, ``other``) edges between distinct fingerprints within ``max_distance``.

    Each edge is emitted at least once. Shards with more than ``max_shard_size`` fingerprints are
    split further, which does not affect the set of edges.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be from 0 to 6")

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mask, shards, values in _iter_complete_shards(batches):
            for left, right in _iter_candidate_pairs(
                mask, shards, values, 8 - max_distance
            ):
                distance = np.bitwise_count((left ^ right).view(np.uint64))
                is_match = (distance > 0) & (distance <= max_distance)
                yield pa.record_batch(
                    [left[is_match], right[is_match]], ["node", "other"]
                )

    return (
        _assign_shards(fingerprints, max_distance, max_shard_size)
        .repartition("mask", "shard")
        .sortWithinPartitions("mask", "shard")
        .mapInArrow(search_partition, EDGE_SCHEMA)
    )


def _covering_position_sets(max_distance: int) -> list[tuple[int, ...]]:
    """Greedily cover all sets of ``max_distance`` byte positions with sets two positions larger."""
    uncovered = set(combinations(range(8), max_distance))
    position_sets = []
    while uncovered:
        candidates = combinations(range(8), max_distance + 2)
        best = max(
            candidates,
            key=lambda c: len(uncovered & set(combinations(c, max_distance))),
        )
        uncovered -= set(combinations(best, max_distance))
        position_sets.append(best)
    return position_sets


def _mask_excluding_bytes(positions: Iterable[int]) -> str:
    mask_bytes = [0 if pos in positions else 255 for pos in range(8)]
    return f"{int.from_bytes(mask_bytes, 'little', signed=True)}L"


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, max_shard_size: int
) -> DataFrame:
    """Return one row per fingerprint and byte ``mask``, with the masked value as its ``shard``."""
    mask_structs = []
    for positions in _covering_position_sets(max_distance):
        # A similar pair matches on at least two excluded positions, so the first can be skipped.
        finer_masks = ", ".join(
            _mask_excluding_bytes(set(positions) - {pos}) for pos in positions[1:]
        )
        mask_structs.append(
            f"struct({_mask_excluding_bytes(positions)} AS mask, array({finer_masks}) AS finer)"
        )
    with_masks = fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(mask_structs)}))"
    )
    shard = F.expr("fingerprint & mask AS shard")
    oversized_shards = materialize(
        with_masks.groupBy("mask", shard)
        .count()
        .filter(F.col("count") > max_shard_size)
    )
    return (
        with_masks.select("*", shard)
        .join(oversized_shards, ["mask", "shard"], "left")
        .selectExpr("fingerprint", "explode(nvl2(count, finer, array(mask))) AS mask")
        .select("mask", shard, "fingerprint")
    )


def _iter_complete_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Regroup sorted rows into chunks that share a mask and contain only complete shards."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        in_last_shard = (rows[:2] == rows[:2, -1:]).all(axis=0)
        complete = rows[:, ~in_last_shard]
        pending = rows[:, in_last_shard]
        for mask in np.unique(complete[0]):
            yield mask, *complete[1:, complete[0] == mask]
    if pending.size:
        yield pending[0, 0], *pending[1:]


def _iter_candidate_pairs(
    mask: int, shards: np.ndarray, values: np.ndarray, min_shared_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs from the same shard that share at least ``min_shared_bytes`` bytes."""
    count = len(values)
    positions = [pos for pos in range(8) if not mask >> 8 * pos & 255]
    shard_ids = np.unique(shards, return_inverse=True)[1]
    terms = np.stack(
        [shard_ids << 11 | pos << 8 | values >> 8 * pos & 255 for pos in positions],
        axis=1,
    )
    term_order = np.argsort(terms.ravel(), kind="stable")
    postings = term_order // len(positions)
    # For each fingerprint and term, find the range of later entries in that posting list.
    starts = np.argsort(term_order).reshape(terms.shape) + 1
    sizes = np.searchsorted(terms.ravel()[term_order], terms, side="right") - starts
    candidate_counts = sizes.sum(axis=1)
    batch_starts = find_run_starts(
        sizes_to_offsets(candidate_counts)[:-1] // _PAIRS_PER_BATCH
    )
    for rows in np.split(np.arange(count), batch_starts[1:]):
        candidates = postings[concat_ranges(starts[rows].ravel(), sizes[rows].ravel())]
        pairs, match_counts = np.unique(
            np.repeat(rows, candidate_counts[rows]) * count + candidates,
            return_counts=True,
        )
        pairs = pairs[8 - len(positions) + match_counts >= min_shared_bytes]
        yield values[pairs // count], values[pairs % count]
