"""Exact substring deduplication (Lee et al., 2022) using a distributed, sparse suffix array.

1. Split each text into overlapping segments around ``anchors``. A segment with a unique anchor
   gram contains no repeat, and filtering these out shuffles only hashes, not text.
2. Deduplicate identical segments into one leaf, so any number of copies adds only one suffix.
3. Build the ``suffix_array`` from the leaf suffixes that start at the anchors. Its maximal repeat
   groups identify which bytes of a leaf also occur earlier in another leaf.

A ``place`` is a location struct of document id, text digest and byte offset. Its sort order
defines which occurrence is earlier.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.llm import anchors
from offblock.llm.batches import (
    from_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
    to_byte_buffer,
    find_run_starts,
    rebatch_by_text_size,
)
from offblock.llm.corpus import text_digest, text_or_empty
from offblock.llm.expressions import span
from offblock.llm.steps import materialize
from offblock.llm.suffix_array import SuffixArray, shift_location

_DOCUMENT_KEY = ["doc", "digest"]
_SEGMENT_FIELDS = ["start", "length", "lead", "copies"]
_MAX_ID = 2**63 - 1
_COMPARISON_BATCH_BYTES = 32 << 20
_TEXT_BYTES_PER_BATCH = 128 << 10
_ROWS_PER_BATCH = 10_000


class RepeatIndex:
    """Index of repeated substrings of at least ``min_length`` UTF-8 bytes in ``docs``.

    Repeats never cross document boundaries, but their occurrences may overlap. Null text is
    treated as empty. Rows with the same id and text count as a single document. Different texts
    with the same id are ordered by digest, and null ids sort last. Other columns are ignored.
    Long texts are not truncated, and empty input produces no rows. Each task scans at most
    ``max_bucket`` suffixes at a time.
    """

    def __init__(
        self, docs: DataFrame, min_length: int = 100, max_bucket: int = 100_000
    ):
        self._min_length = min_length
        self._texts = docs.select(
            F.col("doc_id").cast("bigint"),
            F.ifnull("doc_id", F.lit(_MAX_ID)).alias("doc"),
            text_digest().alias("digest"),
            text_or_empty().cast("binary").alias("text"),
        )
        self._candidates = materialize(
            _find_candidate_segments(self._texts, min_length)
        )
        self._leaves = materialize(
            self._segments()
            .groupBy(_anchor_gram_hash(min_length), "lead", "segment")
            .agg(F.min("place").alias("place"))
        )
        self._suffixes = SuffixArray(self._leaves, min_length, max_bucket)

    def without_repeats(self) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes for each input row.

        A byte is removed if it falls in any occurrence of a repeat after the first. Overlapping
        and adjacent spans are merged. A span may split a multibyte character, so ``kept`` is binary.
        """
        leaf_locations_df = self._leaves.selectExpr("place.*", "NULL AS span")
        duplicate_span = span(
            F.expr("place.start + skip"), F.expr("place.start + skip + length")
        )
        markers_df = (
            leaf_locations_df.union(
                materialize(self._suffixes.later_parts()).select(
                    "place.*", duplicate_span
                )
            )
            .groupBy(*_DOCUMENT_KEY)
            .agg(
                F.collect_set("start").alias("firsts"),
                F.collect_list("span").alias("spans"),
            )
        )
        return (
            self._texts.join(self._candidates, _DOCUMENT_KEY, "left")
            .join(markers_df, _DOCUMENT_KEY, "left")
            .mapInArrow(
                partial(_remove_duplicate_spans, window=self._min_length),
                "doc_id bigint, n_bytes bigint, kept binary, starts array<int>, ends array<int>",
            )
            .withColumn("removed", F.zip_with("starts", "ends", span))
            .select("doc_id", "n_bytes", "removed", "kept")
        )

    def repeat_groups(self) -> DataFrame:
        """Return one row per occurrence of each maximal repeat, with its ``doc_id`` and ``start``.

        ``first_doc_id``, ``first_start`` and ``length`` identify the repeat. If a whole segment of
        a repeat has additional occurrences, the repeat is reported in parts, each listing all of
        its own occurrences.
        """
        members_df = materialize(self._suffixes.members())
        # A leaf's occurrences form their own group, unless other leaves also contain the whole leaf.
        whole_leaves_df = self._leaves.selectExpr(
            "place", "0 AS skip", "length(segment) AS length", "place AS first"
        ).join(members_df, ["place", "skip", "length"], "left_anti")
        stride = f"(length(segment) - {self._min_length - 1})"
        occurrences_df = materialize(
            self._segments()
            .withColumn(
                "by", F.expr(f"explode(sequence(0, (copies - 1) * {stride}, {stride}))")
            )
            .select(shift_location("place", "by").alias("own"), "lead", "segment")
            .join(self._leaves, ["lead", "segment"])
            .join(members_df.union(whole_leaves_df), "place")
            .select("first", "length", shift_location("own", "skip").alias("own"))
            .distinct()
        )
        return occurrences_df.join(
            _merge_repeat_chains(occurrences_df), ["first", "length"]
        ).select(
            F.nullif("first.doc", F.lit(_MAX_ID)).alias("first_doc_id"),
            F.col("first.start").alias("first_start"),
            F.col("chain_length").alias("length"),
            "occurrences",
            F.nullif("own.doc", F.lit(_MAX_ID)).alias("doc_id"),
            "own.start",
        )

    def _segments(self) -> DataFrame:
        """Return the ``place``, ``lead``, ``copies`` and ``segment`` bytes of each candidate."""
        bigint_fields = "".join(
            f"{name} bigint, " for name in (*_DOCUMENT_KEY, "start", "lead", "copies")
        )
        return (
            self._texts.join(self._candidates, _DOCUMENT_KEY)
            .mapInArrow(_extract_segment_bytes, f"{bigint_fields}segment binary")
            .select(
                F.struct(*_DOCUMENT_KEY, "start").alias("place"),
                "lead",
                "copies",
                "segment",
            )
        )


def _anchor_gram_hash(min_length: int) -> Column:
    gram = F.expr(
        f"substring(segment, int(lead) + 1, {anchors.choose_gram_length(min_length)})"
    )
    return F.xxhash64(gram).alias("gram")


def _find_candidate_segments(texts_df: DataFrame, min_length: int) -> DataFrame:
    """Collect each document's ``segments`` whose anchor gram also occurs at another anchor."""

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _COMPARISON_BATCH_BYTES):
            yield from _assign_shuffle_keys(
                batch, anchors.segment_texts(batch["text"], min_length)
            )

    columns = ("key", *_DOCUMENT_KEY, *_SEGMENT_FIELDS)
    schema = ", ".join([*(f"{name} bigint" for name in columns), "seen_twice boolean"])
    return (
        # A row's shuffle key depends on its batch, so task retries must produce the same batches.
        texts_df.sortWithinPartitions(*_DOCUMENT_KEY)
        .mapInArrow(segment_batches, schema)
        .withColumn("peers", F.count("*").over(Window.partitionBy("key")))
        .filter("seen_twice OR peers > 1")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set(F.struct(*_SEGMENT_FIELDS)).alias("segments"))
    )


def _assign_shuffle_keys(
    batch: pa.RecordBatch, segments: anchors.Segments
) -> list[pa.RecordBatch]:
    """Assign a shuffle ``key`` to each segment.

    One row per gram uses the gram as its key, to match rows from other batches. The remaining
    rows are already known to be candidates, so their keys are salted to avoid skew.
    """
    order = np.argsort(segments.gram)
    run_starts = find_run_starts(segments.gram[order])
    counts = np.diff(run_starts, append=len(order))
    is_repeated, is_first = np.zeros((2, len(order)), bool)
    is_repeated[order], is_first[order[run_starts]] = (
        np.repeat(counts > 1, counts),
        True,
    )
    doc_ids, digests = (batch[name].to_numpy()[segments.doc] for name in _DOCUMENT_KEY)
    columns = {
        "key": np.where(is_first, segments.gram, segments.gram ^ digests ^ doc_ids),
        "doc": doc_ids,
        "digest": digests,
        **{name: getattr(segments, name) for name in _SEGMENT_FIELDS},
        "seen_twice": is_repeated | (segments.copies > 1),
    }
    return pa.table(columns).to_batches(_ROWS_PER_BATCH)


def _unnest(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten a list array into parent row indices, followed by its values or struct fields."""
    values = lists.flatten()
    fields = values.flatten() if pa.types.is_struct(values.type) else [values]
    return [column.to_numpy() for column in (pc.list_parent_indices(lists), *fields)]


def _extract_segment_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        data, offsets = to_byte_buffer(batch["text"])
        segments = np.array(_unnest(batch["segments"]))
        for chunk_start in range(0, segments.shape[1], _ROWS_PER_BATCH):
            row, start, length, lead, copies = segments[
                :, chunk_start : chunk_start + _ROWS_PER_BATCH
            ]
            segment = from_byte_buffer(
                data[concat_ranges(offsets[row] + start, length)],
                sizes_to_offsets(length),
            )
            key_columns = {name: batch[name].take(row) for name in _DOCUMENT_KEY}
            segment_columns = {
                "start": start,
                "lead": lead,
                "copies": copies,
                "segment": segment,
            }
            yield pa.record_batch(key_columns | segment_columns)


def _merge_repeat_chains(occurrences_df: DataFrame) -> DataFrame:
    """Reassemble repeats longer than a segment by merging overlapping parts with equal occurrences.

    Return the first part of each chain, with its ``chain_length`` and ``occurrences`` count.
    """
    relative_location_hash = F.expr(
        "xxhash64(own.doc, own.digest, own.start - first.start)"
    )
    chain_keys = ["first.doc", "first.digest", "occurrences", "signature"]
    chain_window = Window.partitionBy(*chain_keys).orderBy("first.start", "length")
    end = F.col("first.start") + F.col("length")
    prev_max_end = F.max(end).over(
        chain_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences_df.groupBy("first", "length")
        .agg(
            F.count("*").alias("occurrences"),
            F.bit_xor(relative_location_hash).alias("signature"),
        )
        .filter("occurrences > 1")
        .withColumn("breaks", F.col("first.start") > prev_max_end)
        .withColumn("number", F.count_if("breaks").over(chain_window))
        .groupBy(*chain_keys, "number")
        .agg(F.min(F.struct("first", "length")).alias("head"), F.max(end).alias("end"))
        .selectExpr("head.*", "end - head.first.start AS chain_length", "occurrences")
    )


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Remove the marked ``spans`` and every segment that is not its leaf's first occurrence."""
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        data, offsets = to_byte_buffer(batch["text"])
        # Leave a gap after each text so that spans never merge across documents.
        padded_offsets = offsets + np.arange(len(offsets))
        row, start, length, _, copies = _unnest(batch["segments"])
        leaf_row, leaf_start = _unnest(batch["firsts"])
        span_row, span_start, span_end = _unnest(batch["spans"])
        run_starts = padded_offsets[row] + start
        stride = length - window + 1
        # In a run of identical segments, only the leading one can be the leaf's first occurrence.
        is_first = np.isin(run_starts, padded_offsets[leaf_row] + leaf_start)
        duplicate_spans = np.array(
            [
                run_starts + is_first * stride,
                run_starts + (copies - 1) * stride + length,
            ]
        )
        starts, ends = _merge_spans(
            np.concatenate(
                [
                    duplicate_spans[0, copies > is_first],
                    padded_offsets[span_row] + span_start,
                ]
            ),
            np.concatenate(
                [
                    duplicate_spans[1, copies > is_first],
                    padded_offsets[span_row] + span_end,
                ]
            ),
        )
        row = padded_offsets.searchsorted(starts, side="right") - 1
        list_offsets = starts.searchsorted(padded_offsets)
        # The byte ranges alternate between kept and removed.
        range_lengths = np.diff(
            np.ravel([starts - row, ends - row], "F"), prepend=0, append=len(data)
        )
        kept_bytes = data[
            np.repeat(np.arange(len(range_lengths)) % 2 == 0, range_lengths)
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "kept": from_byte_buffer(
                kept_bytes, offsets - sizes_to_offsets(ends - starts)[list_offsets]
            ),
        }
        for name, positions in (("starts", starts), ("ends", ends)):
            relative_positions = (positions - padded_offsets[row]).astype(np.int32)
            columns[name] = pa.ListArray.from_arrays(list_offsets, relative_positions)
        yield pa.record_batch(columns)


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    return np.delete(starts, merge_indices + 1), np.delete(ends, merge_indices)
