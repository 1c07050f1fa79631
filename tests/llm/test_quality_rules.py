"""Test text statistics against brute force, and learned rules on synthetic and held-out labels."""

import random
from collections import Counter

import numpy as np

from offblock.llm import quality_rules, queries
from offblock.llm.corpus import in_fold, read_table
from offblock.llm.quality_rules import Condition, Rule
from offblock.llm.text_statistics import COUNTS
from tests.builders import make_df
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(9)
    fragments = ["a", "b", "a", " ", " ", " ", "\n", "\r\n", "#", "<é>", "\U0001f600"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n * 5)) for n in range(60)),
    ]
    unique_words = [f"w{n}" for n in range(50)]
    boundary_cases = ((49, 0), (50, 0), (45, 15), (44, 15))
    texts += [
        " ".join(unique_words[:n] + unique_words[:n_repeated])
        for n, n_repeated in boundary_cases
    ]
    rows = [
        *enumerate([*texts, generate_text(rng, 150_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    result_df = quality_rules.apply_rules(
        with_conflicting_columns(make_documents(spark, rows), "row n_words kept"), []
    )
    assert result_df.columns[:4] == ["doc_id", "text", "row", "a.b c"]
    expected = [(doc_id, *brute_force(text)) for doc_id, text in rows]
    assert_same_rows(result_df.select("doc_id", *COUNTS, "base_failed"), expected)


def test_sequential_covering_recovers_known_rules_despite_label_noise():
    rng = np.random.default_rng(10)
    examples = np.zeros(3000, [("bad", bool), ("x", float), ("y", float), ("z", float)])
    for feature in "xyz":
        examples[feature] = rng.random(3000).round(2)
    ground_truth = (examples["x"] > 0.8) | (examples["y"] <= 0.3) & (
        examples["z"] > 0.5
    )
    examples["bad"] = ground_truth ^ (rng.random(3000) < 0.03)
    rules = quality_rules.run_sequential_covering(examples)
    rejected = np.any([rule.covers(examples) for rule in rules], axis=0)
    assert (rejected == ground_truth).mean() > 0.99
    assert [len(rule.conditions) for rule in rules[:2]] == [1, 2]


def test_reports_first_matching_rule(spark):
    rules = [
        Rule(
            (
                Condition("symbols_per_word", True, 0.5),
                Condition("n_words", False, 60.0),
            )
        ),
        Rule((Condition("symbols_per_word", True, 1e-05),)),
    ]
    cases = (("#", 60), ("#", 61), ("", 60))
    texts = [
        " ".join(f"w{n}{suffix}" for n in range(n_words)) for suffix, n_words in cases
    ]
    result_df = quality_rules.apply_rules(
        make_documents(spark, enumerate(texts)), rules
    )
    expected = [(0, False, str(rules[0])), (1, False, str(rules[1])), (2, True, None)]
    assert_same_rows(result_df.select("doc_id", "kept", "rule"), expected)


def test_learned_rules_generalise_to_held_out_documents(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    labels_df = queries.quality_labels(spark, medium_dir)
    rules = quality_rules.learn_rules(docs_df, labels_df.filter(~in_fold(3, 0)))
    result_df = quality_rules.apply_rules(docs_df, rules)
    held_out_df = result_df.filter(in_fold(3, 0) & ~result_df.base_failed).join(
        labels_df, "doc_id"
    )
    predicted, label = np.array(collect_rows(held_out_df.select("kept", "label"))).T
    assert predicted[label == 1].mean() > 0.97
    assert predicted[label == 0].mean() < 0.15

    plan = get_physical_plan(result_df.filter("kept"))
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("regexp_extract_all(coalesce(text") == 3


def test_learns_no_rules_from_missing_classes_or_identical_features(spark):
    docs_df = make_documents(spark, [(n, "the same") for n in range(12)])
    for labels in ([], [1] * 12, [0] * 12, [0, 1, None] * 4):
        labels_df = make_df(spark, enumerate(labels), "doc_id bigint, label int")
        assert quality_rules.learn_rules(docs_df, labels_df) == []
