"""Vectorize texts as term weights for latent semantic analysis.

There are three equally weighted feature groups: hashed byte trigrams capture content, runs of
character classes capture style, and within-document word and bigram frequencies capture
repetition.
"""

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from offblock.llm.batches import to_byte_buffer, find_run_starts, split_words

_TRIGRAM_BITS = 9
_FREQUENCY_BANDS = 8
# Class 0 is the default, which covers lowercase letters and non-ASCII bytes.
_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    " \t\r\v\f",
    "\n",
    punctuation,
    ".,;:",
    "!?",
)
_BYTE_TO_CLASS = np.zeros(256, np.uint16)
for _number, _members in enumerate(_CHARACTER_CLASSES, start=1):
    _BYTE_TO_CLASS[list(_members.encode())] = _number

FEATURE_GROUP_SIZES = (1 << _TRIGRAM_BITS, 8**3, 2 * _FREQUENCY_BANDS)
NUM_FEATURES = sum(FEATURE_GROUP_SIZES)


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return a row of ``NUM_FEATURES`` term counts for each text."""
    data, offsets = to_byte_buffer(texts)
    trigram_hashes = (
        _encode_trigrams(data.astype(np.uint32), 8) * np.uint32(0x9E3779B1)
        >> 32 - _TRIGRAM_BITS
    )

    classes = _BYTE_TO_CLASS[data]
    is_run_start = np.concatenate([[True], classes[1:] != classes[:-1], [True]])
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start[: len(data)])
    return np.hstack(
        [
            _count_trigrams(trigram_hashes, offsets, FEATURE_GROUP_SIZES[0]),
            _count_trigrams(
                _encode_trigrams(classes[run_starts], 3),
                run_starts.searchsorted(offsets),
                FEATURE_GROUP_SIZES[1],
            ),
            *_frequency_spectra(texts),
        ]
    )


def compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Multiply square-root term frequencies by ``idf`` and L2-normalize each feature group."""
    feature_groups = np.hsplit(
        np.sqrt(counts) * idf, np.cumsum(FEATURE_GROUP_SIZES)[:-1]
    )
    return np.hstack([normalize_rows(group) for group in feature_groups])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _encode_trigrams(symbols: np.ndarray, bits: int) -> np.ndarray:
    """Encode the trigram starting at each position as an integer."""
    padded = np.pad(symbols, (0, 2))
    return padded[:-2] << 2 * bits | padded[1:-1] << bits | padded[2:]


def _count_trigrams(
    trigrams: np.ndarray, offsets: np.ndarray, num_features: int
) -> np.ndarray:
    """Count each text's trigrams, excluding the last two, which extend into the next text."""
    stops = np.maximum(offsets[1:] - 2, offsets[:-1])
    trigrams_per_text = (
        trigrams[start:stop] for start, stop in zip(offsets[:-1], stops, strict=True)
    )
    return np.array(
        [np.bincount(codes, minlength=num_features) for codes in trigrams_per_text]
    )


def _frequency_spectra(texts: pa.Array) -> list[np.ndarray]:
    """Count each text's word and bigram occurrences by frequency band (1, 2-3, 4-7, ...)."""
    words, offsets = split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    vocab_size = word_ids.max(initial=0) + 1
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    unigram_keys = (doc_indices * vocab_size + word_ids) * vocab_size
    bigram_keys = (unigram_keys[:-1] + word_ids[1:])[
        doc_indices[:-1] == doc_indices[1:]
    ]

    spectra = []
    for keys in (np.sort(unigram_keys), np.sort(bigram_keys)):
        run_starts = find_run_starts(keys)
        frequency = np.diff(run_starts, append=len(keys))
        band = np.minimum(np.log2(frequency).astype(int), _FREQUENCY_BANDS - 1)
        bin_indices = keys[run_starts] // vocab_size**2 * _FREQUENCY_BANDS + band
        counts = np.bincount(
            bin_indices, frequency, minlength=len(texts) * _FREQUENCY_BANDS
        )
        spectra.append(counts.reshape(len(texts), _FREQUENCY_BANDS))
    return spectra
