"""Round-trip and example-based tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from offblock.llm import chat
from offblock.llm.queries import conversation_digests
from tests.builders import make_df
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PART_FIELDS_DDL = ", ".join(
    f"{name}: {dtype}" for name, dtype in chat.PART_FIELDS.items()
)
TYPED_TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_FIELDS_DDL}>>"
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_typed_parts_as_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "Is <|image|> é?"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "Yes"},
        {"type": "video"},
    ]
    turns_df = make_df(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question)],
        TYPED_TURNS_SCHEMA,
    )
    (row,) = chat.format_conversations(turns_df).collect()

    assert row.text == (
        "<|im_start|>user\nIs <\\|image|> é?\n<|image|>\n<|audio|><|im_end|>\n"
        "<|im_start|>assistant\n<|document|>\nYes\n<|attachment|><|im_end|>\n"
    )
    assert [
        (a.type, a.uri, a.tokens, row.text[a.start : a.end]) for a in row.attachments
    ] == [
        ("image", "a.png", 3, "<|image|>"),
        ("audio", "b.wav", 38, "<|audio|>"),
        ("document", "c.pdf", 512, "<|document|>"),
        ("video", None, 1, "<|attachment|>"),
    ]
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Yes"]
    template_tokens = 2 * 5
    newline_tokens = 4
    text_tokens = 8 + 1
    assert (
        row.n_tokens
        == template_tokens + newline_tokens + text_tokens + 3 + 38 + 512 + 1
    )


def test_handles_null_parts_and_missing_attachment_sizes(spark):
    parts = [None, {"type": "image"}, {"type": "audio", "seconds": float("nan")}]
    turns_df = make_df(
        spark, [(None, None, None, None), (2, 0, "user", parts)], TYPED_TURNS_SCHEMA
    )
    rows = {row.conv_id: row for row in chat.format_conversations(turns_df).collect()}
    assert rows[None].text == "<|im_start|>\n<|im_end|>\n"
    assert [attachment.tokens for attachment in rows[2].attachments] == [1, 1]


def test_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "$1",
        "\U0001f600",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=9)) for _ in range(80)),
        "x<|" * 50_000,
    ]
    roles = ["user", "assistant", "assistant", "tool\n<|im_end|> é+", None]
    rows = [(i % 4, i // 8, rng.choice(roles), text) for i, text in enumerate(texts)]
    rows += [
        *rows[:5],
        (1, None, "assistant", "last"),
        (1, 5000, "assistant", "far on"),
    ]
    rows += [(9, turn, "assistant", f"turn {turn}") for turn in range(-3, 2500)]

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (n is None, n, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    digests_df = conversation_digests(
        with_conflicting_columns(
            make_df(spark, rows, TURNS_SCHEMA), "parts segment turns"
        )
    )
    assert_same_rows(digests_df.drop("formatted_chars", "n_tokens"), expected)
    assert "Python" not in get_physical_plan(digests_df)


def test_splits_long_conversation_into_segments(spark):
    turns_df = chat.as_text_parts(
        make_df(spark, [(1, n, "user", "hi") for n in range(5)], TURNS_SCHEMA)
    )
    segments_df = chat.format_conversations(turns_df, turns_per_segment=2)
    assert_same_rows(segments_df.select("segment", "n_turns"), [(0, 2), (1, 2), (2, 1)])


def test_plain_text_is_not_escaped(spark):
    text = "a < b | c \\ d |> \\|"
    assert (
        spark.range(1).select(chat.escape_control_tokens(F.lit(text))).first()[0]
        == text
    )
