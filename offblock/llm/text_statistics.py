"""Per-row text statistics (counts and ratios), computed with DataFrame functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.llm.corpus import WORD_PATTERN
from offblock.llm.expressions import let

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each ratio's numerator and denominator. Unlike the share of distinct words, these do not drift
# with text length, so a rule learned on short texts does not penalize long ones.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}

_REPEAT_WINDOW = 3


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of a text's ``COUNTS`` and ``RATIOS``. A ratio with a zero denominator is 0.

    - ``word_chars``: code points in words.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    """

    def build_statistics(counts: Column) -> Column:
        ratios = (
            F.ifnull(
                F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
            ).alias(name)
            for name, (numerator, denominator) in RATIOS.items()
        )
        return F.struct(
            *(counts[name].cast("bigint").alias(name) for name in COUNTS), *ratios
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        let(words, lambda w: let(lines, lambda ls: _compute_counts(text, w, ls))),
        build_statistics,
    )


def _compute_counts(text: Column, words: Column, lines: Column) -> Column:
    return F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.size(lines).alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        _count_repeated_words(words).alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent."""

    def build_ngram(_: Column, index: Column) -> Column:
        ngram_text = F.concat_ws(
            " ", *(words[index + offset] for offset in range(_REPEAT_WINDOW))
        )
        return F.struct(ngram_text.alias("words"), index.alias("at"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram.words == prev_ngram.words) | (ngram.words == next_ngram.words)

        repeated = F.filter(sorted_ngrams, is_repeated)
        positions = F.transform(
            repeated, lambda ngram: F.sequence(ngram.at, ngram.at + _REPEAT_WINDOW - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _REPEAT_WINDOW + 1, F.lit(0))
    )
    return let(F.sort_array(F.transform(start_words, build_ngram)), count_covered_words)
