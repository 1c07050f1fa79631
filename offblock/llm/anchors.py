"""Select a sparse set of suffixes by winnowing, such that every repeated window can be found.

A window's anchor is the start of its minimum-hash k-gram (Schleimer et al., 2003). Identical
windows therefore have anchors at the same offset, on identical k-grams. Adjacent windows usually
share an anchor, and together they form that anchor's segment.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from offblock.llm.batches import (
    slice_by_bytes,
    concat_ranges,
    to_byte_buffer,
    find_run_starts,
)

_MAX_BATCH_BYTES = 128 << 10
_MAX_CHUNK_BYTES = 256 << 10
_MAX_GRAM_LENGTH = 32
_GRAM_WEIGHTS = (
    np.random.default_rng(0).integers(0, 1 << 64, _MAX_GRAM_LENGTH, np.uint64) | 1
)


class Segments(NamedTuple):
    """Per-segment arrays of text index, byte range, relative anchor offset and k-gram hash.

    Periodic text produces runs of identical segments, which are run-length encoded as one entry
    with a ``copies`` count. Each copy starts at the window following the previous copy's last.
    """

    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray
    lead: np.ndarray
    copies: np.ndarray
    gram: np.ndarray


def choose_gram_length(window: int) -> int:
    """Choose the k-gram length. Longer means fewer chance matches; shorter, fewer segments."""
    return min(max(window // 3, 1), _MAX_GRAM_LENGTH)


def segment_texts(texts: pa.Array, window: int) -> Segments:
    """Split texts into segments that cover every window of ``window`` bytes exactly once."""
    data, offsets = to_byte_buffer(texts)
    results = [np.empty((5, 0), np.int64)]
    for rows in slice_by_bytes(texts, _MAX_BATCH_BYTES):
        batch_offsets = offsets[rows.start : rows.stop + 1]
        # Only very long texts need multiple chunks; a chunk boundary may split a segment in two.
        for chunk_start in range(
            batch_offsets[0], batch_offsets[-1] - window + 1, _MAX_CHUNK_BYTES
        ):
            stop = min(chunk_start + _MAX_CHUNK_BYTES + window - 1, batch_offsets[-1])
            start, *fields = _segment_buffer(
                data[chunk_start:stop],
                batch_offsets.clip(chunk_start, stop) - chunk_start,
                window,
            )
            results.append([start + chunk_start, *fields])
    start, *fields = np.hstack(results)
    doc = offsets.searchsorted(start, side="right") - 1
    return Segments(doc, start - offsets[doc], *fields)


def _segment_buffer(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> list[np.ndarray]:
    gram_length = choose_gram_length(window)
    hashes = _sliding_window_reduce(
        _combine_hashes(data.astype(np.uint32), np.uint32(1)),
        gram_length,
        _combine_hashes,
    )
    indexed_hashes = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    anchors = _sliding_window_reduce(
        indexed_hashes, window - gram_length + 1, np.minimum
    ).astype(np.int32)

    cross_boundary_counts = np.minimum(np.diff(offsets), window - 1)
    invalid_starts = concat_ranges(
        offsets[1:] - cross_boundary_counts, cross_boundary_counts
    )
    anchors[invalid_starts[invalid_starts < len(anchors)]] = -1
    starts = find_run_starts(anchors)
    lengths = np.diff(starts, append=len(anchors)) + window - 1
    is_valid = anchors[starts] >= 0
    starts = starts[is_valid]
    lengths = lengths[is_valid]
    gram_hashes = (
        sliding_window_view(data, gram_length)[anchors[starts]]
        @ _GRAM_WEIGHTS[:gram_length]
    ).view(np.int64)

    same_text = np.diff(offsets.searchsorted(starts, side="right")) == 0
    candidates = np.flatnonzero(
        same_text & (np.diff(lengths) == 0) & (gram_hashes[1:] == gram_hashes[:-1])
    )
    # A segment is shorter than two windows, so comparing its first and last windows is enough.
    windows = sliding_window_view(data, window)
    is_duplicate = np.ones(len(candidates), bool)
    for positions in (starts, starts + lengths - window):
        is_duplicate &= (
            windows[positions[candidates]] == windows[positions[candidates + 1]]
        ).all(axis=1)
    run_starts = np.delete(np.arange(len(starts)), candidates[is_duplicate] + 1)
    copies = np.diff(run_starts, append=len(starts))
    starts = starts[run_starts]
    return [
        starts,
        lengths[run_starts],
        anchors[starts] - starts,
        copies,
        gram_hashes[run_starts],
    ]


def _sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * np.uint32(0x9E3779B1)
    combined += right
    combined ^= combined >> np.uint32(15)
    return combined
