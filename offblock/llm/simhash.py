"""Near-duplicate detection using SimHash (Charikar, 2002).

Fingerprints are deduplicated first, ``byte_index`` finds similar pairs among them, and connected
components cluster the pairs into groups.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from offblock.llm.batches import (
    sizes_to_offsets,
    slice_by_bytes,
    concat_ranges,
    to_byte_buffer,
    split_words,
)
from offblock.llm.byte_index import find_similar_pairs
from offblock.llm.components import connected_components
from offblock.llm.corpus import text_digest
from offblock.llm.steps import materialize
from offblock.operators.joins import join_lookup

_SEED = 42
_TEXT_BYTES_PER_BATCH = 1 << 20


def compute_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a bigint, by bitwise majority vote of its shingle hashes.

    ASCII letters are lowercased, and each shingle is joined with single spaces and hashed with
    XXH64. Repeated shingles count each time. A text with fewer than ``shingle_words`` words is one
    shingle. Null text or text with no words has fingerprint 0. Long texts are not truncated, and
    a tie leaves the bit unset.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        slices = slice_by_bytes(texts, _TEXT_BYTES_PER_BATCH)
        return pa.array(
            np.concatenate([_simhash(texts[rows], shingle_words) for rows in slices])
        )

    return simhash(F.ifnull(text, F.lit("")))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group`` for each input row.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance`` (0 to 6). ``component_id`` is the smallest id in the connected component, and
    ``group`` is its smallest fingerprint. ``text_digest`` distinguishes texts with the same id.

    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows are
    preserved. Rows with a null id still link other rows, and ``component_id`` is null only if all
    ids in the group are null. Empty input produces no rows, and other columns are ignored.
    """
    fingerprints_df = materialize(
        docs.select(
            "doc_id",
            text_digest().alias("text_digest"),
            compute_fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = connected_components(
        materialize(find_similar_pairs(distinct_df, max_distance))
    )
    groups_df = materialize(
        distinct_df.join(
            components_df, F.col("fingerprint") == F.col("node"), "left"
        ).select(
            "fingerprint",
            "first_id",
            F.coalesce("component", "fingerprint").alias("group"),
        )
    )
    component_ids_df = groups_df.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    lookup_df = materialize(
        join_lookup(groups_df.drop("first_id"), component_ids_df, ["group"], "inner")
    )
    return join_lookup(fingerprints_df, lookup_df, ["fingerprint"], "inner").select(
        "doc_id", "fingerprint", "component_id", "group", "text_digest"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the row with the smallest id in each ``find_near_duplicates`` group, unchanged."""
    doc_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_digest")
    representatives_df = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(F.min(doc_key).alias("identity"))
    )
    packed_df = docs.select(
        F.struct("*").alias("row"), "doc_id", text_digest().alias("text_digest")
    )
    dedup_window = Window.partitionBy("identity").orderBy("identity")
    return (
        packed_df.select("row", doc_key.alias("identity"))
        .join(representatives_df, "identity", "left_semi")
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .select("row.*")
    )


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = split_words(pc.ascii_lower(texts))
    # Append a space to every word so that each shingle is a slice of one shared buffer.
    data, word_starts = to_byte_buffer(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    n_words = np.diff(offsets)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_word_indices = concat_ranges(offsets[:-1], n_shingles)
    shingle_ends = word_starts[first_word_indices + np.repeat(width, n_shingles)] - 1
    shingles = map(
        data.tobytes().__getitem__,
        map(slice, word_starts[first_word_indices].data, shingle_ends.data),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)),
        np.uint64,
        len(first_word_indices),
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty_rows = np.flatnonzero(n_shingles)
    hash_offsets = sizes_to_offsets(n_shingles)[nonempty_rows]
    for bit in np.arange(64, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & np.uint64(1), hash_offsets)
        fingerprints[nonempty_rows] |= (2 * votes > n_shingles[nonempty_rows]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)
