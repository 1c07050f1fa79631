"""Encode a corpus as blocks of word ids, keeping the vocabulary in a distributed table.

Ids are assigned in descending frequency order. A word's count is then a step function of its id,
with at most sqrt(2N) steps for N tokens, so a task only needs to hold those steps in memory.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.batches import sizes_to_offsets, split_words, rebatch_by_text_size
from offblock.llm.corpus import text_or_empty
from offblock.llm.ranks import BucketedRanker
from offblock.llm.shards import encode_varints, decode_varints
from offblock.llm.steps import materialize, stored_for_now
from offblock.schemas import BIGINT, struct
from offblock.session import create_small_df

NOTHING, START, UNKNOWN, END, FIRST_WORD = range(5)

_BLOCK_BYTES = 6 << 20
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, held_out array<boolean>, sizes array<bigint>, tokens binary"
)


@dataclass(frozen=True)
class WordCounts:
    """Training frequency of each id, stored as (count, number of words) pairs by descending count."""

    classes: list[tuple[int, int]]
    texts: int

    @cached_property
    def spectrum(self) -> list[tuple[int, int]]:
        """The (count, number of distinct tokens) pairs, including the end-of-text token."""
        return [*self.classes, (self.texts, 1)] if self.texts else []

    @cached_property
    def tokens(self) -> int:
        return sum(count * num_distinct for count, num_distinct in self.spectrum)

    @cached_property
    def distinct(self) -> int:
        return sum(num_distinct for _, num_distinct in self.spectrum)

    def first_ids(self) -> np.ndarray:
        return (
            FIRST_WORD
            + sizes_to_offsets([num_words for _, num_words in self.classes])[:-1]
        )

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray]:
        first_ids = np.concatenate([[NOTHING, START, UNKNOWN, END], self.first_ids()])
        counts = np.array(
            [0, self.texts, 0, self.texts, *(count for count, _ in self.classes)]
        )
        return first_ids, counts

    def of(self, ids: np.ndarray) -> np.ndarray:
        first_ids, counts = self._steps
        return counts[first_ids.searchsorted(ids, side="right") - 1]


@dataclass(frozen=True)
class Vocabulary:
    """A table mapping each ``word`` to its ``id``, with the frequency of each id."""

    words: DataFrame
    counts: WordCounts

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode new documents in the ``encode_corpus`` block format, marking all as held out."""
        with stored_for_now(_encode_local_blocks(docs, F.lit(True))) as blocks:
            return materialize(_with_global_ids(blocks, self.words))


def encode_corpus(docs: DataFrame, held_out: Column) -> tuple[Vocabulary, DataFrame]:
    """Build a vocabulary from the documents not ``held_out``, and encode all documents as blocks.

    A block is one row covering a few megabytes of text: ``doc_ids``, ``held_out`` flags, document
    ``sizes`` in words, and varint-encoded ids in ``tokens``. ASCII letters are lowercased, and
    frequency ties are broken by word hash. A null text is treated as empty and a null ``held_out``
    as false. Extra columns are ignored.
    """
    with stored_for_now(_encode_local_blocks(docs, held_out)) as blocks:
        vocabulary = _build_vocabulary(blocks)
        return vocabulary, materialize(_with_global_ids(blocks, vocabulary.words))


def _encode_local_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Dictionary-encode each block against its own ``words`` list, with training ``counts``."""

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
            words, offsets = split_words(pc.ascii_lower(batch["text"]))
            dict_encoded = words.dictionary_encode()
            sizes = np.diff(offsets)
            local_ids = dict_encoded.indices.to_numpy()
            is_training = np.repeat(~batch["held_out"].to_numpy(False), sizes)
            counts = np.bincount(
                local_ids[is_training], minlength=len(dict_encoded.dictionary)
            )
            columns = {
                "doc_ids": _to_single_row_list(batch["doc_id"]),
                "held_out": _to_single_row_list(batch["held_out"]),
                "sizes": _to_single_row_list(sizes),
                "tokens": encode_varints(local_ids),
                "words": _to_single_row_list(dict_encoded.dictionary),
                "counts": _to_single_row_list(counts),
            }
            yield pa.record_batch(columns)

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.ifnull(held_out, F.lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    blocks = texts.mapInArrow(
        encode_partition, f"{_BLOCK_SCHEMA}, words array<string>, counts array<bigint>"
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _to_single_row_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_vocabulary(blocks: DataFrame) -> Vocabulary:
    block_counts = blocks.select(F.inline(F.arrays_zip("words", "counts"))).toDF(
        "word", "count"
    )
    total_counts = (
        block_counts.filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    num_training_docs = (
        blocks.select(F.explode("held_out").alias("held_out"))
        .filter("NOT held_out")
        .count()
    )
    with stored_for_now(total_counts) as words:
        frequency_classes = sorted(
            map(tuple, words.groupBy("count").count().collect()), reverse=True
        )
        counts = WordCounts(frequency_classes, num_training_docs)
        first_id_rows = zip(
            (count for count, _ in frequency_classes),
            counts.first_ids().tolist(),
            strict=True,
        )
        first_ids_df = create_small_df(
            blocks.sparkSession, first_id_rows, struct(count=BIGINT, first_id=BIGINT)
        )
        ranker = BucketedRanker(words, ["count"], ["word"])
        ranked = ranker.ranked(ranker.cells().join(first_ids_df, "count"))
        return Vocabulary(
            materialize(ranked.selectExpr("word", "first_id + rank AS id")), counts
        )


def _with_global_ids(blocks: DataFrame, words: DataFrame) -> DataFrame:
    def remap_ids(block: pa.Table, id_mapping: pa.Table) -> pa.Table:
        local_ids = decode_varints(block["tokens"], 1)
        local_to_global = np.full(local_ids.max(initial=0) + 1, UNKNOWN)
        local_to_global[id_mapping["place"].to_numpy()] = id_mapping["id"].to_numpy()
        return block.drop_columns("tokens").append_column(
            "tokens", encode_varints(local_to_global[local_ids])
        )

    block_words = blocks.select(
        F.col("block").alias("of"), F.posexplode("words").alias("place", "word")
    )
    return (
        blocks.select("block", "doc_ids", "held_out", "sizes", "tokens")
        .groupBy("block")
        .cogroup(block_words.join(words, "word").drop("word").groupBy("of"))
        .applyInArrow(remap_ids, f"block bigint, {_BLOCK_SCHEMA}")
    )
