"""Test that sequence packing round-trips token ids and fills sequences efficiently."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offblock.llm import packing, tokenizing
from offblock.llm.linear_grouping import plan_packing
from offblock.llm.queries import TOKENIZER_FILE
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_sequences_contain_every_token_exactly_once(spark, name):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        "a " * 62 + "a",
        "a " * 63 + "a",
        generate_text(rng, 9000),
    ]
    rows = [
        *enumerate(texts + [generate_text(rng, rng.randrange(50)) for _ in range(150)])
    ]
    rows += [rows[20], (None, "no id")]
    docs_df = with_conflicting_columns(make_documents(spark, rows), "piece length ids")
    pieces_df = tokenizing.tokenize_and_split(
        docs_df, tokenizer_file(name), 64, end_id=2
    )
    packed_df = packing.pack_pieces(pieces_df, 64, groups=16)

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            expected.append(
                (doc_id, piece, max(end - 64, 0), ids[max(end - 64, 0) : end])
            )

    sequence_rows = packing.assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, expected)
    n_tokens = sum(len(piece[3]) for piece in expected)
    assert sum(map(len, sequences.values())) == n_tokens
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= math.ceil(n_tokens / 64 * 1.02)


def test_cached_chunk_encoder_matches_tokenizer(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    with open(tokenizer_file(), encoding="utf-8") as file:
        tokenizer_json = file.read()
    cached = tokenizing.ChunkEncoder(tokenizer_json)
    reference = tokenizing.TextEncoder(tokenizer_json)
    rng = random.Random(8)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u1680",
        "\x85",
    ]
    fragments += [
        "a",
        "the",
        "'s",
        "'",
        "12",
        "!",
        "é",
        "漢",
        "\U0001f600",
        "<|endoftext|>",
    ]
    fragments += ["\x7f", "\x1f", "\0", "\n\n", "Z", "ll", ".", "@", "["]
    for _ in range(30):
        texts = pa.array(
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(100)
        )
        for actual, expected in zip(
            cached.encode(texts), reference.encode(texts), strict=True
        ):
            assert actual.tolist() == expected.tolist()


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)),
    st.data(),
)
def test_plan_assigns_every_piece_within_capacity(histogram, data):
    runs = plan_packing(histogram, 40, data.draw(st.integers(1, 12)), small_share=0.1)
    assigned_counts = Counter()
    for run in runs:
        assert run.count > 0 and 0 < sum(run.lengths) <= 40
        for length in run.lengths:
            assigned_counts[length] += run.count
    assert assigned_counts == histogram


def test_plan_beats_best_fit_decreasing_worst_case():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert (
        sum(run.count for run in plan_packing(histogram, 1000, 5, small_share=1))
        == 11_000
    )
    assert (
        sum(run.count for run in plan_packing(histogram, 1000, 5, small_share=0.1))
        == 9000
    )


@pytest.mark.parametrize("capacity", [1024, 8191])
def test_large_corpus_plan_wastes_under_one_percent(capacity):
    histogram = {length: 10**12 // (length + 300) for length in range(1, capacity + 1)}
    n_tokens = sum(length * count for length, count in histogram.items())
    runs = plan_packing(histogram, capacity, 256, small_share=1 / 16)
    assert sum(run.count for run in runs) * capacity < n_tokens * 1.01


def test_packing_equal_lengths_preserves_columns_and_is_deterministic(spark, configure):
    pieces_df = with_conflicting_columns(
        make_df(spark, [(n, 0, 3) for n in range(90)], PIECES_SCHEMA), "rank row offset"
    )
    packed_df = packing.pack_pieces(pieces_df, 10)
    assert packed_df.columns[3:] == ["rank", "row", "a.b c", "sequence_id", "offset"]
    expected_slots = [
        (sequence_id, offset) for sequence_id in range(30) for offset in (0, 3, 6)
    ]
    assert_same_rows(packed_df.select("sequence_id", "offset"), expected_slots)
    first_run = collect_rows(packed_df)
    configure("spark.sql.shuffle.partitions", 11)
    assert_same_rows(packing.pack_pieces(pieces_df.repartition(2), 10), first_run)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        packing.pack_pieces(make_df(spark, [(1, 0, length)], PIECES_SCHEMA), 10)
