"""Bin-pack document pieces into training sequences without splitting them further.

Spark computes a histogram of piece lengths, which has at most ``capacity`` rows. The packing plan
is built from that histogram alone and then broadcast. It consists of patterns of identical
sequences, at most a few per length and group. Each piece is assigned a slot by its rank among
pieces of the same length, so the packing is global while each task only sees its own partition.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.corpus import unpack_row_with_results
from offblock.llm.linear_grouping import PackingPattern, plan_packing
from offblock.llm.ranks import BucketedRanker
from offblock.llm.steps import materialize
from offblock.schemas import BIGINT, struct
from offblock.session import create_small_df

# Pieces of one length ranked in [first_rank, stop_rank) are assigned round-robin to the sequences
# and placed contiguously from first_offset. Round-robin assignment separates copies of a document.
_SLOT_SCHEMA = struct(
    length=BIGINT,
    first_rank=BIGINT,
    stop_rank=BIGINT,
    first_sequence=BIGINT,
    first_offset=BIGINT,
    sequences=BIGINT,
)


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int = 256, small_share: float = 1 / 16
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces`` (doc_id, piece, length).

    Pieces are contiguous from offset 0 and no sequence exceeds ``capacity``; a length outside 1 to
    ``capacity`` raises ``ValueError``. See ``linear_grouping.plan_packing`` for the grouping
    parameters. Rounding wastes roughly 1 / ``groups`` of the space.

    Pieces of equal length are ordered by a hash of id and piece, so results are deterministic.
    Duplicate rows are packed separately, and empty input gives empty output. The two new columns
    overwrite any with the same name; other columns pass through unchanged.
    """
    nested = materialize(pieces.select(F.struct("*").alias("row")))
    keyed = nested.selectExpr(
        "row", "row.length", "xxhash64(row.doc_id, row.piece) AS lot"
    )
    ranker = BucketedRanker(keyed, ["length"], ["lot"])
    buckets = materialize(ranker.cells())
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(buckets.groupBy(valid_length).sum("rows").collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    patterns = plan_packing(histogram, capacity, groups, small_share)
    slots = create_small_df(pieces.sparkSession, _iter_slots(patterns), _SLOT_SCHEMA)
    packed = (
        ranker.ranked(buckets)
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < stop_rank")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) % sequences AS sequence_id",
            "first_offset + (rank - first_rank) div sequences * length AS offset",
        )
    )
    return unpack_row_with_results(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's token ``ids`` and list its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * pattern.count
            yield length, first_rank, next_rank[
                length
            ], sequence_id, offset, pattern.count
            offset += per_sequence * length
        sequence_id += pattern.count
