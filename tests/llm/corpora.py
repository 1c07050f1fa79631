"""Builders for small test corpora. All texts are synthetic, including deliberate edge cases."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.llm.corpus import SCHEMAS
from tests.builders import make_df, write_records

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sä", "to", "vi", "wé", "zu", "th", "ion"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "ÄRGER İstanbul ẞ ΣΟΦΟΣ stay, ASCII Falls",
    "no\u00a0break\u2003em\u3000wide\x85next\x1cseparator \u00a0 \u2028 end",
    "\ufeffmarked \U0001f600 beyond \x00 the plane \U0001f600",
    "  leading,  double and trailing spaces \r\n\r\n it's  'll ",
    "echo echo echo echo echo",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER))


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""

    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(n_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in [*names.split(), "a.b c"])
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write every corpus table to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema_ddl in SCHEMAS.items():
        write_records(
            folder / f"{name}.parquet",
            tables.get(name, []),
            StructType.fromDDL(schema_ddl),
        )
    return str(folder)
