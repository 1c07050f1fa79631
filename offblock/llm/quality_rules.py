"""Quality filtering with a learned, human-readable decision list.

Rules are learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994;
Cohen, 1995) on a bounded sample of labelled documents. The list then runs as one ``CASE WHEN``
over the statistics of each text, with no Python on the executors and no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.corpus import labelled_sample, text_or_empty, unpack_row_with_results
from offblock.llm.expressions import expand_struct
from offblock.llm.text_statistics import COUNTS, RATIOS, compute_text_statistics

FEATURES = ("n_words", *RATIOS)


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class Rule:
    """Rejects documents that meet all conditions. Its string form is a SQL predicate."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions)) or "true"

    def covers(self, examples: np.ndarray) -> np.ndarray:
        covered = np.ones(len(examples), bool)
        for condition in self.conditions:
            covered &= (
                examples[condition.feature] > condition.threshold
            ) == condition.above
        return covered


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> list[Rule]:
    """Learn an ordered list of rules separating documents with ``label`` 0 from those with 1.

    Statistics for at most ``max_examples`` labelled documents are collected to the driver. Returns
    no rules unless the sample contains both labels.
    """
    sample = labelled_sample(docs, labels, max_examples)
    stats = sample.select(
        "doc_id", "label", expand_struct(compute_text_statistics(F.col("text")))
    )
    rows = sorted(
        stats.select(F.xxhash64("doc_id"), F.col("label") == 0, *FEATURES).collect()
    )
    dtype = [("bad", bool), *((feature, float) for feature in FEATURES)]
    return run_sequential_covering(np.array([row[1:] for row in rows], dtype))


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add text counts and quality filter results to every row of ``docs``.

    ``base_failed`` flags texts that are too short or too repetitive, ``rule`` is the first learned
    rule that rejects the text, and ``kept`` is true if neither applies. Null or empty texts have no
    words and fail. A value equal to a threshold does not exceed it. Long texts are not truncated,
    duplicate rows are preserved, and empty input gives empty output. The new columns overwrite any
    with the same name; other columns pass through unchanged.
    """
    word_count = F.col("n_words")
    repeat_count = F.col("n_repeat_words")
    base_failed = (word_count < min_words) | (
        100 * repeat_count > max_repeat_percent * word_count
    )
    evaluated = (
        docs.select(
            F.struct("*").alias("row"),
            expand_struct(compute_text_statistics(text_or_empty())),
        )
        .withColumns({"base_failed": base_failed, "rule": first_matching_rule(rules)})
        .withColumn("kept", ~F.col("base_failed") & F.isnull("rule"))
    )
    return unpack_row_with_results(evaluated, *COUNTS, "base_failed", "kept", "rule")


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE WHEN`` expression that returns the first matching rule's text, or null."""
    branches = "".join(f" WHEN {rule} THEN '{rule}'" for rule in rules)
    return F.expr(f"CASE{branches} END" if rules else "string(NULL)")


def run_sequential_covering(examples: np.ndarray) -> list[Rule]:
    """Repeatedly learn a rule and remove the examples it covers, until no rule survives pruning.

    ``examples`` is a record array with a ``bad`` flag and one field per feature. Each rule is grown
    on two thirds of the examples and pruned on the rest, where its precision must exceed 50%.
    """
    rules = []
    is_held_out = np.arange(len(examples)) % 3 == 2
    grow_set = examples[~is_held_out]
    prune_set = examples[is_held_out]
    while rule := _prune_rule(_grow_rule(grow_set), prune_set):
        rules.append(rule)
        grow_set = grow_set[~rule.covers(grow_set)]
        prune_set = prune_set[~rule.covers(prune_set)]
    return rules


def _grow_rule(examples: np.ndarray) -> list[Condition]:
    """Greedily add conditions by information gain until only bad examples are covered."""
    conditions = []
    features = [name for name in examples.dtype.names if name != "bad"]
    while 0 < examples["bad"].sum() < len(examples):
        splits = (
            _find_best_split(examples, name, above)
            for name in features
            for above in (True, False)
        )
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        examples = examples[Rule((condition,)).covers(examples)]
    return conditions


def _find_best_split(
    examples: np.ndarray, feature: str, above: bool
) -> tuple[float, Condition]:
    """Return the best FOIL gain and its condition, splitting midway between adjacent values."""
    order = np.argsort(-examples[feature] if above else examples[feature])
    values = examples[feature][order]
    bad_counts = np.cumsum(examples["bad"][order])[:-1]
    precision = np.maximum(bad_counts, 1) / np.arange(1, len(values))
    gains = (
        (values[1:] != values[:-1])
        * bad_counts
        * np.log2(precision / examples["bad"].mean())
    )
    best_index = gains.argmax()
    low, high = sorted(values[best_index : best_index + 2])
    threshold = min((low + high) / 2, np.nextafter(high, low))
    return gains[best_index], Condition(feature, above, float(threshold))


def _prune_rule(conditions: list[Condition], examples: np.ndarray) -> Rule | None:
    """Return the shortest best-scoring rule prefix, or None if no prefix has a positive score."""

    def score_rule(rule: Rule) -> int:
        is_bad = examples["bad"][rule.covers(examples)]
        return is_bad.sum() - (~is_bad).sum()

    prefixes = [Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))]
    best_rule = max(prefixes, key=score_rule, default=None)
    return best_rule if best_rule and score_rule(best_rule) > 0 else None
