"""Apply a chat template to training conversations using only built-in DataFrame functions.

A turn is a list of typed parts. A visitor renders each part as its text or a placeholder. The
turn is formatted as ``<|im_start|>role``, a newline, its newline-separated parts, ``<|im_end|>``
and a final newline.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.expressions import (
    expand_struct,
    let,
    prefix_sums,
    span,
    extract_substrings,
    total,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_TEXT_TOKEN_PATTERN = r"[\p{L}\p{N}]+|\S"
# Per-turn overhead: the two markers, the role, and the newlines after the role and the turn.
_FRAME_TOKENS = 5


def escape_control_tokens(text: Column) -> Column:
    """Add a backslash between ``<`` and ``|`` so that the text cannot contain a control token."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


@dataclass(frozen=True)
class PartVisitor:
    """Render each part type and estimate how many tokens it expands to in the model.

    An attachment of unknown size counts as one patch, frame or page. Text is estimated at one
    token per word or punctuation mark. Subclass this to support another model.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return ``type``, ``uri``, ``rendered`` and ``tokens``. A null type defaults to text."""
        part_type = F.ifnull(part.type, F.lit("text"))
        rendered = (
            F.when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(_placeholder_part("attachment", F.lit(1)))
        )
        return rendered.withField("type", part_type).withField("uri", part.uri)

    def visit_text(self, part: Column) -> Column:
        text = F.ifnull(part.text, F.lit(""))
        return _rendered_part(
            escape_control_tokens(text),
            F.regexp_count(text, F.lit(_TEXT_TOKEN_PATTERN)),
        )

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            F.ceil(side / self.patch_pixels) for side in (part.width, part.height)
        )
        return _placeholder_part(
            "image", _at_least_one(patch_cols) * _at_least_one(patch_rows)
        )

    def visit_audio(self, part: Column) -> Column:
        frames = F.ceil(part.seconds * self.audio_tokens_per_second).try_cast("int")
        return _placeholder_part("audio", _at_least_one(frames))

    def visit_document(self, part: Column) -> Column:
        return _placeholder_part(
            "document", _at_least_one(part.pages) * self.tokens_per_page
        )


def as_text_parts(turns: DataFrame) -> DataFrame:
    """Wrap each turn's plain ``text`` in a single-element ``parts`` array."""
    values = {"type": F.lit("text"), "text": F.col("text")}
    fields = (
        values.get(k, F.lit(None)).cast(dtype).alias(k)
        for k, dtype in PART_FIELDS.items()
    )
    return turns.select(
        "conv_id", "turn", "role", F.array(F.struct(*fields)).alias("parts")
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor | None = None,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, parts) into one row per ``conv_id`` and ``segment``.

    Conversations are split every ``turns_per_segment`` turn numbers to avoid collecting a very
    long one in a single task. Concatenating the segments in order restores it. Each row has:

    - ``text``, ``n_turns``, and ``n_tokens`` with all attachments expanded;
    - ``loss_spans``: the code point ranges of the text parts from ``trained_roles``;
    - ``attachments``: ``type``, ``uri``, ``tokens``, ``start`` and ``end`` of each placeholder.

    Null texts, roles and part lists are treated as empty, and roles are URL-encoded. Turns with
    the same number, including duplicate rows, are all kept and ordered by role and content. Turns
    with a null number come last, in a null segment. A null ``conv_id`` is a regular grouping key.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    role = F.ifnull("role", F.lit(""))
    parts = F.transform(F.ifnull("parts", F.array()), (visitor or PartVisitor()).visit)
    turn = F.struct("turn", role.alias("role"), parts.alias("parts"))
    segment = F.floor(F.col("turn") / turns_per_segment).alias("segment")
    grouped = turns.groupBy("conv_id", segment).agg(F.collect_list(turn).alias("turns"))
    pieces = F.flatten(
        F.transform(
            F.sort_array("turns"), lambda t: _render_turn_pieces(t, trained_roles)
        )
    )
    return grouped.select(
        "conv_id",
        "segment",
        F.size("turns").cast("bigint").alias("n_turns"),
        expand_struct(let(let(pieces, _with_offsets), _assemble_conversation)),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into each turn's original ``role`` and ``content``."""

    def decode_turn(fields: Column) -> Column:
        return F.struct(
            F.url_decode(fields[0]).alias("role"), unescape(fields[1]).alias("content")
        )

    turns = F.regexp_extract_all(
        text, F.lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"), 1
    )
    return F.transform(turns, lambda turn: let(F.split(turn, "\n", 2), decode_turn))


def extract_trained_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""
    return F.transform(extract_substrings(text, loss_spans), unescape)


def _rendered_part(rendered: Column, tokens: Column) -> Column:
    return F.struct(rendered.alias("rendered"), tokens.cast("bigint").alias("tokens"))


def _placeholder_part(name: str, tokens: Column) -> Column:
    return _rendered_part(F.lit(f"<|{name}|>"), tokens)


def _at_least_one(count: Column) -> Column:
    return F.greatest(count, F.lit(1)).cast("bigint")


def _render_turn_pieces(turn: Column, trained_roles: Sequence[str]) -> Column:
    """Render a turn as an array of pieces: its parts and the surrounding template strings."""

    def template_piece(rendered: Column, tokens: int) -> Column:
        null_string = F.lit(None).cast("string")
        piece = (
            _rendered_part(rendered, F.lit(tokens))
            .withField("type", null_string)
            .withField("uri", null_string)
        )
        return F.array(piece.withField("trained", F.lit(False)))

    def render_part(part: Column, index: Column) -> Column:
        is_trained = (part.type == "text") & turn.role.isin(list(trained_roles))
        piece = F.array(part.withField("trained", is_trained))
        return F.when(
            index > 0, F.concat(template_piece(F.lit("\n"), 1), piece)
        ).otherwise(piece)

    header = F.concat(F.lit(TURN_START), F.url_encode(turn.role), F.lit("\n"))
    return F.concat(
        template_piece(header, _FRAME_TOKENS),
        F.flatten(F.transform(turn.parts, render_part)),
        template_piece(F.lit(f"{TURN_END}\n"), 0),
    )


def _with_offsets(pieces: Column) -> Column:
    """Add each piece's ``start`` and ``end`` offsets in the concatenated text."""

    def add_offsets(piece: Column, end: Column) -> Column:
        return piece.withField("start", end - F.length(piece.rendered)).withField(
            "end", end
        )

    return F.zip_with(
        pieces, prefix_sums(F.transform(pieces.rendered, F.length)), add_offsets
    )


def _assemble_conversation(pieces: Column) -> Column:
    trained = F.filter(pieces, lambda piece: piece.trained)
    attachments = F.filter(pieces, lambda piece: piece.type != "text")
    return F.struct(
        F.array_join(pieces.rendered, "").alias("text"),
        total(pieces.tokens).alias("n_tokens"),
        F.transform(trained, lambda piece: span(piece.start, piece.end)).alias(
            "loss_spans"
        ),
        F.transform(attachments, lambda p: p.dropFields("rendered", "trained")).alias(
            "attachments"
        ),
    )
