"""Test the k-NN classifier on held-out labels, against brute force, and on edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from offblock.llm import neighbour_voting, queries, terms
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate synthetic texts, with every third one in uppercase with exclamation marks."""
    rng = random.Random(3)
    clean_texts = [generate_text(rng, 80) for _ in range(60)]
    return [
        text if n % 3 else text.upper().replace(" ", "!! ")
        for n, text in enumerate(clean_texts)
    ]


@pytest.fixture(scope="module")
def model(spark, texts) -> neighbour_voting.NeighbourModel:
    labels = [(n, int(n % 3 > 0)) for n in range(30)] * 2 + [
        (40, None),
        (None, 1),
        (999, 0),
    ]
    return neighbour_voting.fit(
        make_documents(spark, enumerate(texts)), make_df(spark, labels, LABELS_SCHEMA)
    )


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    scored_df = queries.quality_scores(spark, medium_dir).filter("held_out")
    labelled_df = scored_df.join(queries.quality_labels(spark, medium_dir), "doc_id")
    predicted, label = np.array(
        collect_rows(labelled_df.select("predicted", "label"))
    ).T
    assert predicted[label == 1].mean() > 0.95
    assert predicted[label == 0].mean() < 0.15


def test_scores_match_brute_force_knn(spark, texts, model):
    scored_by_id = collect_by_id(
        neighbour_voting.classify(make_documents(spark, enumerate(texts)), model, 14)
    )
    for doc_id, text in enumerate(texts):
        embedding = (
            terms.compute_tfidf(terms.count_terms(pa.array([text])), model.rarity)
            @ model.basis
        )
        similarities = model.examples @ embedding[0] / np.linalg.norm(embedding)
        nearest = np.argsort(-similarities)[:14]
        expected = np.average(model.labels[nearest], weights=similarities[nearest])
        assert scored_by_id[doc_id].score == pytest.approx(expected)
        assert scored_by_id[doc_id].predicted == (doc_id % 3 > 0)


def test_edge_case_scores_depend_only_on_text(spark, texts, model):
    rows = [*enumerate([*EDGE_CASE_TEXTS, texts[1] * 3000]), (None, "one"), (3, "one")]
    scored_df = neighbour_voting.classify(
        with_conflicting_columns(make_documents(spark, rows), "row SCORE"), model
    )
    assert scored_df.columns == ["doc_id", "text", "row", "a.b c", "score", "predicted"]
    scored_by_id = collect_by_id(scored_df)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert scored_by_id[0].score == scored_by_id[1].score == pytest.approx(2 / 3)
    assert scored_by_id[None].score == scored_by_id[3].score


def test_vote_includes_all_tied_neighbours(spark):
    docs_df = make_documents(spark, [(n, "the same text") for n in range(4)])
    model = neighbour_voting.fit(
        docs_df, make_df(spark, [(0, 0), (1, 1), (2, 1), (3, 1)], LABELS_SCHEMA)
    )
    assert_same_rows(
        neighbour_voting.classify(docs_df, model, 1).select("score"), [(0.75,)] * 4
    )


def test_training_sample_is_bounded_and_may_be_empty(spark, texts):
    docs_df = make_documents(spark, enumerate(texts))
    labels_df = make_df(spark, enumerate([1] * 60), LABELS_SCHEMA)
    assert len(neighbour_voting.fit(docs_df, labels_df, max_examples=5).labels) == 5
    empty_model = neighbour_voting.fit(docs_df, labels_df.limit(0))
    assert_same_rows(
        neighbour_voting.classify(docs_df, empty_model).select("score"), [(0.5,)] * 60
    )
