"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offblock.llm.batches import (
    from_byte_buffer,
    sizes_to_offsets,
    slice_by_bytes,
    concat_ranges,
    to_byte_buffer,
    rebatch_by_text_size,
)
from offblock.llm.corpus import text_or_empty

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_TEXT_BYTES_PER_BATCH = 2 << 20
_BYTES_PER_CALL = 64 << 10
_REMEMBERED_BYTES = 9 << 20
# Bytes that cannot start a whitespace character in UTF-8.
_IS_NON_WHITESPACE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``max_length``.

    Only the first piece of a multi-piece document may be shorter. ``start`` is the piece's token
    offset in the document, and ``ids`` holds its token ids as little-endian unsigned 32-bit
    integers. Special token strings in the input are encoded as ordinary text.

    A null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with a
    null id are processed normally. Empty input yields no pieces, and extra columns are ignored.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    encoder_cls = ChunkEncoder if ChunkEncoder.suits(definition) else TextEncoder
    # Workers reuse broadcast values across tasks, so this dict also caches each worker's encoder.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = encoder_cls(
                    broadcast_state.value["definition"]
                )
            ids, offsets = broadcast_state.value["encoder"].encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield _build_pieces_batch(
                batch["doc_id"], terminated_ids, np.diff(offsets) + 1, max_length
            )
        pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_partition, PIECES_SCHEMA)


class TextEncoder:
    """Encoder that passes each text to the tokenizer without chunking."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the n + 1 offsets that delimit the texts."""
        encoded = [self._ids(text) for text in texts.to_pylist()]
        return np.fromiter(chain(*encoded), "<u4"), sizes_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        # A batch size of one limits the tokenizer to the task's own core.
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids


class ChunkEncoder(TextEncoder):
    """Encoder that produces the same ids several times faster by encoding each distinct word once.

    Texts are split into chunks at boundaries that byte-level BPE never merges across, and the
    token ids of each chunk are cached.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = json.loads(definition)["model"]["vocab"]
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._chunks = pa.array([], pa.binary())
        self._chunk_ids = np.empty(0, "<u4")
        self._chunk_bounds = np.zeros(1, np.int64)

    @staticmethod
    def suits(definition: str) -> bool:
        """Return whether the tokenizer is plain byte-level BPE, for which chunking is safe."""
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and not any(model.get(option) for option in unsupported_options)
            and all(token["special"] for token in config["added_tokens"])
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_byte_buffer(texts)
        chunk_offsets = _find_chunk_boundaries(data, text_offsets)
        cache_indices = self._remember(from_byte_buffer(data, chunk_offsets))
        starts = self._chunk_bounds[cache_indices]
        sizes = np.diff(self._chunk_bounds)[cache_indices]
        return (
            self._chunk_ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[chunk_offsets.searchsorted(text_offsets)],
        )

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Encode and cache any new chunks, and return the cache index of every input chunk."""
        if self._chunks.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent chunks tend to be seen early.
            self._chunks = self._chunks[: len(self._chunks) // 2]
            self._chunk_bounds = self._chunk_bounds[: len(self._chunks) + 1]
            self._chunk_ids = self._chunk_ids[: self._chunk_bounds[-1]]
        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        new_chunks = dict_encoded.dictionary[num_cached:].cast(pa.string())
        batches = (
            new_chunks[rows].to_numpy(False).tolist()
            for rows in slice_by_bytes(new_chunks, _BYTES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), "<u4")
        chunk_ends = np.cumsum(pc.binary_length(new_chunks).to_numpy())
        id_ends = sizes_to_offsets(self._token_bytes[ids]).searchsorted(chunk_ends)
        self._chunks = dict_encoded.dictionary
        self._chunk_bounds = np.concatenate(
            [self._chunk_bounds, len(self._chunk_ids) + id_ends]
        )
        self._chunk_ids = np.concatenate([self._chunk_ids, ids])
        return dict_encoded.indices.to_numpy()[num_cached:]


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts, between an ASCII letter and a following ASCII non-letter,
    and before a space or on both sides of a newline when a non-whitespace character follows it.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    whitespace_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    whitespace_idx = whitespace_idx[
        _IS_NON_WHITESPACE[data[whitespace_idx + 1]] & ~is_boundary[whitespace_idx + 1]
    ]
    is_boundary[whitespace_idx] = is_boundary[
        whitespace_idx[data[whitespace_idx] == ord("\n")] + 1
    ] = True
    return np.flatnonzero(is_boundary)


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // max_length)
    doc_idx = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = sizes[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
    start = np.maximum(end - max_length, 0)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": start,
        "length": end - start,
        "ids": from_byte_buffer(
            ids.view(np.uint8), sizes_to_offsets(end - start) * ids.itemsize
        ),
    }
    return pa.record_batch(columns)
