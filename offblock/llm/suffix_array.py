"""A distributed suffix array, sorted by Spark and scanned per partition for maximal repeat groups.

Suffixes that start with the same gram form a bucket, and no repeat spans two buckets. A bucket
with too many distinct suffixes for one task is exploded into fixed-length windows, which are
matched by aggregation. This fallback changes the query plan but finds the same duplicate bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.interval_tree import find_maximal_repeats
from offblock.llm.steps import materialize
from offblock.operators.joins import join_lookup

Location = tuple[int, int, int]
# A repeat's first occurrence, its length, and each member leaf with the repeat's byte offset in it.
RepeatGroup = tuple[Location, int, list[tuple[Location, int]]]

_ROWS_PER_BATCH = 10_000
_PART_COLUMNS = ("doc", "digest", "start", "skip", "length")
_FIRST_OCCURRENCE_COLUMNS = ("first_doc", "first_digest", "first_start")


def shift_location(location_col: str, offset_col: str) -> Column:
    return F.col(location_col).withField(
        "start", F.col(f"{location_col}.start") + F.col(offset_col)
    )


class SuffixArray:
    """Suffix array over the distinct segments in ``leaves``.

    Each leaf is located at ``place`` and has ``lead`` bytes before its anchor ``gram``.
    """

    def __init__(self, leaves: DataFrame, min_length: int, max_bucket: int):
        bucket_sizes_df = (
            leaves.groupBy("gram")
            .agg(F.count("*").alias("leaves"))
            .filter("leaves > 1")
        )
        buckets_df = materialize(
            join_lookup(leaves, materialize(bucket_sizes_df), ["gram"], "inner")
        )
        self._min_length = min_length
        self._scannable = buckets_df.filter(F.col("leaves") <= max_bucket)
        self._oversized = buckets_df.filter(F.col("leaves") > max_bucket)

    def members(self) -> DataFrame:
        """Return one row per member leaf for each repeat shared by multiple leaves.

        Each row has the leaf's location (``place``), the repeat's byte offset in the leaf
        (``skip``), its ``length``, and the location of its ``first`` occurrence.
        """
        first_expr = "struct(first_doc AS doc, first_digest AS digest, first_start AS start) AS first"
        scanned_df = self._scan(
            _iter_group_members, (*_PART_COLUMNS, *_FIRST_OCCURRENCE_COLUMNS)
        )
        return scanned_df.selectExpr("place", "skip", "length", first_expr).union(
            self._equal_windows()
        )

    def later_parts(self) -> DataFrame:
        """Return ``place``, ``skip`` and ``length`` for the leaf spans that also occur earlier."""
        windows_df = self._equal_windows().filter(
            shift_location("place", "skip") != F.col("first")
        )
        scanned_df = self._scan(_iter_duplicate_parts, _PART_COLUMNS).select(
            "place", "skip", "length"
        )
        return scanned_df.union(windows_df.drop("first"))

    def _scan(
        self,
        to_rows: Callable[[Iterable[RepeatGroup]], Iterable[tuple]],
        columns: tuple[str, ...],
    ) -> DataFrame:
        min_length = self._min_length

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buckets = groupby(_iter_rows(batches), key=lambda entry: entry[0])
            output_rows = (
                row
                for _, bucket in buckets
                for row in to_rows(_iter_repeat_groups(bucket, min_length))
            )
            for rows in batched(output_rows, _ROWS_PER_BATCH):
                yield pa.record_batch(list(np.array(rows).T), list(columns))

        return (
            self._scannable.selectExpr(
                "gram",
                "substring(segment, int(lead) + 1) AS suffix",
                "substring(segment, 1, int(lead)) AS before",
                "place.*",
            )
            .repartition("gram")
            .sortWithinPartitions("gram", "suffix")
            .mapInArrow(scan_partition, ", ".join(f"{name} bigint" for name in columns))
            .withColumn("place", F.struct("doc", "digest", "start"))
        )

    def _equal_windows(self) -> DataFrame:
        length = self._min_length
        windows_df = self._oversized.selectExpr(
            "place",
            "segment",
            f"explode(sequence(0, length(segment) - {length})) AS skip",
        ).selectExpr(
            "place", "skip", f"substring(segment, skip + 1, {length}) AS window"
        )
        repeated_windows_df = materialize(
            windows_df.groupBy("window")
            .agg(
                F.min(shift_location("place", "skip")).alias("first"),
                F.count("*").alias("leaves"),
            )
            .filter("leaves > 1")
        )
        occurrences_df = join_lookup(
            windows_df, repeated_windows_df, ["window"], "inner"
        )
        return occurrences_df.select("place", "skip", F.lit(length), "first")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(column.to_numpy(False).tolist() for column in batch), strict=True
        )


def _iter_repeat_groups(
    bucket: Iterable[tuple], min_length: int
) -> Iterator[RepeatGroup]:
    _, suffixes, prefixes, *location_fields = zip(*bucket, strict=True)
    locations = list(zip(*location_fields, strict=True))
    for left, right, group in find_maximal_repeats(
        suffixes, [prefix[::-1] for prefix in prefixes], min_length
    ):
        members = [(locations[index], len(prefixes[index]) - left) for index in group]
        first_location = min(
            (doc, digest, start + offset) for (doc, digest, start), offset in members
        )
        yield first_location, left + right, members


def _iter_group_members(groups: Iterable[RepeatGroup]) -> Iterator[tuple]:
    for first_location, length, members in groups:
        yield from (
            (*location, offset, length, *first_location) for location, offset in members
        )


def _iter_duplicate_parts(groups: Iterable[RepeatGroup]) -> Iterator[tuple]:
    """Merge each leaf's duplicate spans into one row.

    All spans cover the leaf's anchor, so their union is contiguous however deeply the groups nest.
    """
    spans_by_leaf = {}
    for first_location, length, members in groups:
        for location, offset in members:
            if (*location[:2], location[2] + offset) != first_location:
                start, end = spans_by_leaf.get(location, (offset, 0))
                spans_by_leaf[location] = min(start, offset), max(end, offset + length)
    return (
        (*location, start, end - start)
        for location, (start, end) in spans_by_leaf.items()
    )
