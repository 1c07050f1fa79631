"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offblock.llm import secrets
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
RANDOM_KEY = "q7Xv2LmZ9pTcR4bW8kYdN3sH"


def brute_force(text: str | None) -> list[tuple]:
    findings = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(findings)]


def test_pattern_findings_match_brute_force(spark):
    rng = random.Random(11)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "QRSTUVWX",
        "0a1b2c3d4e5f",
    ]
    fragments += ["\U0001f600", "é", "\n", "xy", "token=", "toKen:"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    texts += [
        "token:token:abcdefg",
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "a" * 23,
        "a" * 24,
    ]
    rows = [*enumerate([*texts, "é secret=abcdefgh " * 20_000]), (None, "token=123456")]
    scanned = secrets.scan_secrets(
        with_conflicting_columns(make_documents(spark, rows), "row secrets"), classes=()
    )
    assert scanned.columns == ["doc_id", "text", "row", "a.b c", "secrets"]
    results_by_id = collect_by_id(scanned)
    for doc_id, text in rows:
        assert list(map(tuple, results_by_id[doc_id].secrets)) == brute_force(text)


def test_incremental_entropy_matches_per_window_recomputation(spark):
    rng = random.Random(12)
    texts = ["".join(rng.choices("abcdef"[: n % 6 + 1], k=8 + n)) for n in range(40)]

    def entropy(window: str) -> float:
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    max_entropy = secrets.max_window_entropy(F.col("text"), "abcdef", 8)
    for text, actual in collect_rows(
        make_documents(spark, enumerate(texts)).select("text", max_entropy)
    ):
        assert actual == pytest.approx(
            max(entropy(text[n : n + 8]) for n in range(len(text) - 7))
        )


def test_flags_random_strings_and_ignores_ordinary_text(spark):
    expected_kinds_by_text = {
        RANDOM_KEY: ["entropy_base64"],
        "a" * 20 + "z" * 200 + RANDOM_KEY: ["entropy_base64"],
        "9F3A9F3C7E1D7E1D50B2": ["entropy_hex"],
        "xY" * 30: [],
        "thequickbrownfoxjumpsoverlazydogs": [],
        "QuickBrownFoxJumpsOverLazyDogs": [],
        "usr/lib/python3/json-packages/backup_v2": [],
        "31415926535897932384": [],
        "3f2b8c1e-7d4a-4e9b-a6c5-0d1f2e3a4b5c": [],
        "k9Qz7EXAMPLEv2LmT4bW8": [],
    }
    docs = make_documents(
        spark, enumerate(f"see {text}." for text in expected_kinds_by_text)
    )
    scanned = secrets.scan_secrets(docs)
    kinds = collect_rows(scanned.select("doc_id", "secrets.kind"))
    assert sorted(kinds) == list(enumerate(expected_kinds_by_text.values()))
    assert "Python" not in get_physical_plan(
        scanned
    ) and "Exchange" not in get_physical_plan(scanned)


def test_allow_list_suppresses_only_entropy_findings(spark):
    docs = make_documents(spark, [(1, f"token={RANDOM_KEY}")] * 2)
    scanned = secrets.scan_secrets(docs, allow_list=["q7X.*"])
    assert_same_rows(scanned.select("secrets.kind"), [(["assign"],)] * 2)


def test_redaction_replaces_only_merged_findings(spark):
    cases = {
        None: None,
        "": "",
        "\ufeffclean \U0001f600": "\ufeffclean \U0001f600",
        RANDOM_KEY: "#",
        f'\U0001f600 token = "{"0a1b2c" * 5}"\ufeff and {RANDOM_KEY}': '\U0001f600 #"\ufeff and #',
        f"{RANDOM_KEY} secret={RANDOM_KEY}.tail é": "# # é",
    }
    docs = with_conflicting_columns(
        make_documents(spark, enumerate(cases)), "original secrets"
    )
    expected = [(n, text, *["theirs"] * 3) for n, text in enumerate(cases.values())]
    assert_same_rows(secrets.redact_secrets(docs, "#"), expected)
