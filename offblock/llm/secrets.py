"""Detect and redact credentials in text using only DataFrame functions, without a shuffle.

Three regexes match well-known credential formats. Other secrets are detected by comparing
sliding-window Shannon entropy against a threshold for each character class.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from string import ascii_letters, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.corpus import text_or_empty, unpack_row_with_results
from offblock.llm.expressions import (
    expand_struct,
    let,
    prefix_sums,
    span,
    extract_substrings,
)

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_STRING_PATTERN = "[0-9a-f]{24,}"
_SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string>>"


@dataclass(frozen=True)
class CharacterClass:
    """Entropy detection settings for one alphabet.

    A run of ``alphabet`` characters is flagged if any ``window`` consecutive characters have an
    entropy of at least ``min_bits`` bits per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def candidates(self) -> str:
        # The JVM matches character ranges much faster than a list of individual characters.
        codes = set(map(ord, self.alphabet))
        range_starts = sorted(code for code in codes if code - 1 not in codes)
        range_ends = sorted(code for code in codes if code + 1 not in codes)
        ranges = "".join(
            rf"\x{{{a:x}}}-\x{{{b:x}}}"
            for a, b in zip(range_starts, range_ends, strict=True)
        )
        return f"[{ranges}]{{{self.window},}}"


# A random 20-character string averages 3.35 bits per character in hexadecimal and 4.04 in base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64", ascii_letters + digits + "+/_-", window=20, min_bits=3.8
    ),
)

# High-entropy false positives. Each pattern must match the entire candidate.
ALLOW_LIST = (
    # Numbers and dates
    r"[0-9/_+-]+",
    # Words, slugs, paths and constants, with no capital or digit inside a word
    r"(?!.*(?:[a-z][A-Z]|[A-Z]{2}[a-z]|[0-9][A-Za-z])).*",
    # Identifiers in camel case
    r"[a-z]*+(?:[A-Z][a-z]{2,}+){1,16}+[0-9]*",
    # UUIDs
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    # Alphabets and documented placeholders
    r"(?i:.*(?:abcdefgh|01234567|example|placeholder).*)",
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding.

    Offsets are zero-based code points, with an exclusive end. Findings of the same kind never
    overlap. They are sorted by start, then by the order of kinds in ``PATTERN_KINDS`` and
    ``classes``. Candidates that fully match an ``allow_list`` pattern are excluded from entropy
    detection; findings from the three regex detectors are never suppressed.

    Null or empty text has no findings, long texts are scanned in full, duplicate rows are
    preserved, and empty input produces no rows. An existing ``secrets`` column is replaced, and
    all other columns are unchanged.
    """
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)

    def is_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def make_entropy_predicate(
        char_class: CharacterClass,
    ) -> Callable[[Column], Column]:
        _, alphabet, window, min_bits = astuple(char_class)
        return lambda match: (
            ~match.rlike(f"^(?:{allow_pattern})$")
            & (max_window_entropy(match, alphabet, window, enough=min_bits) >= min_bits)
        )

    detectors = [
        ("assign", _ASSIGNMENT_PATTERN, is_long_value),
        ("access", _ACCESS_KEY_PATTERN, F.isnotnull),
        ("hex", _HEX_STRING_PATTERN, F.isnotnull),
        *(
            (char_class.kind, char_class.candidates, make_entropy_predicate(char_class))
            for char_class in classes
        ),
    ]
    findings = [
        _find_matches(text_or_empty(), rank, *detector)
        for rank, detector in enumerate(detectors)
    ]
    secrets = F.transform(
        F.sort_array(F.concat(*findings)), lambda finding: finding.dropFields("rank")
    )
    scanned_df = docs.select(
        F.struct("*").alias("row"), expand_struct(F.struct(secrets.alias("secrets")))
    )
    return unpack_row_with_results(scanned_df, "secrets")


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", **scan_options
) -> DataFrame:
    """Replace each ``scan_secrets`` finding in the ``text`` column with ``placeholder``.

    Overlapping or adjacent findings share one placeholder. Null text stays null.
    """
    packed_df = docs.select(F.struct("*").alias("row"), "text")
    text = F.col("text")
    redacted_text = F.array_join(
        extract_substrings(
            text, _find_uncovered_spans(F.col("secrets"), F.length(text))
        ),
        placeholder,
    )
    output_text = F.when(F.size("secrets") > 0, redacted_text).otherwise(text)
    scanned_df = scan_secrets(packed_df, **scan_options)
    return unpack_row_with_results(
        scanned_df.select(F.col("row").withField("text", output_text).alias("row"))
    )


def max_window_entropy(
    candidate: Column, alphabet: str, window: int, enough: float = math.inf
) -> Column:
    """Return the maximum entropy, in bits per character, of any ``window`` consecutive characters.

    Given character counts c, the entropy is log2(window) - sum(c * log2(c)) / window. Each step
    updates the counts and the sum incrementally for the characters entering and leaving the
    window. Updates stop at the first window whose entropy reaches the ``enough`` threshold.
    """

    def entropy_term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def make_state(counts: Column, term_sum: Column, min_term_sum: Column) -> Column:
        return F.struct(
            counts.alias("counts"),
            term_sum.alias("weights"),
            min_term_sum.alias("least"),
        )

    def max_entropy(state: Column) -> Column:
        return math.log2(window) - state.least / window

    def slide_window(state: Column, step: Column) -> Column:
        def term_delta(symbol: Column, count_delta: int) -> Column:
            count = F.get(state.counts, symbol)
            return entropy_term(count + count_delta) - entropy_term(count)

        def update_count(count: Column, symbol: Column) -> Column:
            return (
                count
                + (symbol == step.enters).cast("int")
                - (symbol == step.leaves).cast("int")
            )

        delta = term_delta(step.enters, 1) + term_delta(step.leaves, -1)
        term_sum = state.weights + F.when(step.enters != step.leaves, delta).otherwise(
            0.0
        )
        min_term_sum = F.when(step.is_full, F.least(state.least, term_sum))
        next_state = make_state(
            F.transform(state.counts, update_count), term_sum, min_term_sum
        )
        return F.when(max_entropy(state) >= enough, state).otherwise(next_state)

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, index: F.struct(
                symbol.alias("enters"),
                F.ifnull(F.get(symbols, index - window), F.lit(-1)).alias("leaves"),
                (index >= window - 1).alias("is_full"),
            ),
        )

    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    initial_state = make_state(
        F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(None).cast("double")
    )
    return F.aggregate(
        let(symbols, build_steps), initial_state, slide_window, max_entropy
    )


def _find_matches(
    text: Column,
    rank: int,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of regex matches that satisfy ``predicate``.

    Offsets are prefix sums of the lengths of all matches and the gaps between them.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, prefix_sums(lengths), build_finding)
        return F.when(F.size(matches) > 0, F.array_compact(spans)).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    def build_finding(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "rank": rank,
            "end": end,
            "kind": kind,
        }
        return F.when(
            predicate(match), F.struct(*(F.lit(v).alias(k) for k, v in fields.items()))
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _find_uncovered_spans(spans: Column, length: Column) -> Column:
    """Return the ranges not covered by any span.

    With starts and ends sorted independently, a gap occurs wherever an end precedes the next start.
    """
    starts = F.array_append(F.sort_array(spans.start), length)
    ends = F.array_prepend(F.sort_array(spans.end), 0)
    return F.filter(
        F.zip_with(ends, starts, span),
        lambda gap, index: (gap.start < gap.end)
        | (index == 0)
        | (index == F.size(spans)),
    )
