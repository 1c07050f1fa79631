"""Test the distributed Katz model against an in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offblock.llm import katz, shards
from offblock.llm.vocabulary import encode_corpus
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)

START = "start of text"
END = "end of text"
UNSEEN = "unseen word"


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for *context, word in self.ngrams(text):
                for start in range(order):
                    self.after[tuple(context[start:])][word] += 1
        counts_of_counts = defaultdict(Counter)
        for context, word_counts in self.after.items():
            counts_of_counts[len(context)].update(word_counts.values())
        self.given_up = {
            n: katz.good_turing_discounts(histogram, 5)
            for n, histogram in counts_of_counts.items()
        }
        self.backoff = cache(self._backoff)

    def ngrams(self, text: str | None) -> list[list[str]]:
        tokens = [START] * (self.order - 1) + split_lowercase_words(text) + [END]
        return [tokens[i : i + self.order] for i in range(len(tokens) - self.order + 1)]

    def probability(self, context: tuple, word: str) -> float:
        word_counts = self.after.get(context, Counter())
        if count := word_counts[word]:
            discount = (
                math.ceil(self.given_up[len(context)][min(count, 6)] * 2**16) / 2**16
            )
            return (count - discount) / word_counts.total()
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def _backoff(self, context: tuple) -> float:
        seen_words = self.after.get(context, ())
        leftover_mass = 1 - sum(self.probability(context, word) for word in seen_words)
        return leftover_mass / (
            1 - sum(self.probability(context[1:], w) for w in seen_words if context)
        )

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(tuple(g[:-1]), g[-1]))
            for g in self.ngrams(text)
        )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(rng, 60) for _ in range(70)),
        "the the " * 3000,
    ]
    return [*enumerate(texts), (31, texts[31]), (None, "no id")]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_model(spark, corpus, order, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 12)
    docs_df = with_conflicting_columns(
        make_documents(spark, corpus), "block held_out score"
    )
    vocabulary, blocks_df = encode_corpus(docs_df, F.col("doc_id") % 3 == 1)
    model = katz.fit(vocabulary, blocks_df, order, keys_per_shard=3000)
    assert model.parameters.shards > 3

    reference = ReferenceModel(
        [text for doc_id, text in corpus if (doc_id or 0) % 3 != 1], order
    )
    counts = reference.after[()]
    scores = model.score(blocks_df).collect()
    assert len(scores) == len(corpus)
    assert vocabulary.counts.tokens == counts.total()
    for row in scores:
        text = dict(corpus)[row.doc_id]
        token_counts = [counts[token] for token in [*split_lowercase_words(text), END]]
        base_score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(base_score)
        assert row.score == pytest.approx(reference.score(text), rel=1e-9)


def test_reference_probabilities_sum_to_one_per_context(corpus):
    reference = ReferenceModel([text for _, text in corpus], 3)
    for context in [*list(reference.after)[:40], ("the", "the"), (UNSEEN, "ka")]:
        mass = sum(
            reference.probability(context, word)
            for word in [*reference.after[()], UNSEEN]
        )
        assert mass == pytest.approx(1, abs=1e-9)


def test_reloaded_model_is_normalised(spark, tmp_path):
    texts = ["a b a c", "a b", "b a b b", "c", "a a b c d"] + ["a b"] * 7
    vocabulary, blocks_df = encode_corpus(
        make_documents(spark, enumerate(texts)), F.lit(False)
    )
    katz.fit(vocabulary, blocks_df).save(str(tmp_path / "model"))
    model = katz.KatzModel.load(spark, str(tmp_path / "model"))
    a, b = (dict(collect_rows(model.vocabulary.words))[word] for word in "ab")
    assert ([a, b], 11) in collect_rows(model.ngram_counts())
    backoff = pytest.approx(ReferenceModel(texts, 2).backoff(("a",)))
    assert ([a], 13, backoff) in collect_rows(model.backoff_weights())

    # P(v w) / P(v) = P(w | v) * P(end | w) / P(end | v). This matrix is similar to the transition
    # matrix, whose rows sum to 1 - P(end | v), so the probabilities of all texts sum to 1.
    words = [*"abcd", "unseen"]
    probes = ["", *words, *(f"{v} {w}" for v in words for w in words)]
    scored_by_id = collect_by_id(
        model.score(model.vocabulary.encode(make_documents(spark, enumerate(probes))))
    )
    p_empty, *p_nonempty = (
        10 ** scored_by_id[doc_id].score for doc_id in range(len(probes))
    )
    p_one_word = np.array(p_nonempty[:5])
    p_two_words = np.array(p_nonempty[5:]).reshape(5, 5)
    nonempty_mass = (
        p_one_word
        @ np.linalg.inv(np.eye(5) - p_two_words / p_one_word[:, None])
        @ np.ones(5)
    )
    assert p_empty + nonempty_mass == pytest.approx(1, abs=1e-12)


def test_good_turing_discounted_mass_equals_singleton_count():
    counts_of_counts = Counter({1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35})
    discounts = katz.good_turing_discounts(counts_of_counts, 5)
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.21) / (1 - 0.21))
    assert sum(
        discounts[count] * counts_of_counts[count] for count in range(1, 6)
    ) == pytest.approx(1000)


def test_model_without_training_data_scores_zero(spark):
    vocabulary, blocks_df = encode_corpus(
        make_documents(spark, [(1, "a b")]), F.lit(True)
    )
    scores_df = katz.fit(vocabulary, blocks_df, 3).score(blocks_df)
    assert_same_rows(collect_rows(scores_df), [(1, True, 3, 0, 0.0, 0.0)])


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.integers(0, 2**40) | st.integers(0, 3)] * 3)))
def test_packed_keys_round_trip_and_sort_lexicographically(rows):
    keys = np.array(rows, np.int64).reshape(-1, 3)
    assert (
        shards.decode_varints(shards.encode_varints(keys << 22), 3).tolist()
        == (keys << 22).tolist()
    )
    unique_keys, inverse_indices = shards.distinct(keys)
    assert list(map(tuple, unique_keys.tolist())) == sorted(set(rows))
    assert unique_keys[inverse_indices].tolist() == keys.tolist()
