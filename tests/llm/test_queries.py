"""Test corpus queries against their reference SQL and on empty tables."""

import pyarrow.parquet as pq
import pytest

from offblock import statements
from offblock.llm import queries
from offblock.llm.__main__ import main
from offblock.llm.corpus import read_table
from tests.comparison import assert_matches_sql
from tests.llm.corpora import write_corpus


@pytest.mark.parametrize(
    ("query", "statement", "left_out"),
    [
        (queries.nearest_vectors, "nearest_vectors", []),
        (queries.language_model_scores, "unigram_scores", ["score"]),
        (queries.quality_verdicts, "text_counts", ["kept", "rule"]),
        (queries.secret_spans, "secret_counts", ["base_sha256", "spans"]),
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement, left_out):
    result = query(spark, medium_dir).drop(*left_out)
    assert_matches_sql(result, medium_dir, statements.load_statement(statement))


def test_formatted_conversations_round_trip_to_turns(spark, medium_dir):
    digests = queries.conversation_digests(
        read_table(spark, medium_dir, "conversations")
    )
    result = digests.drop("formatted_chars", "n_tokens")
    assert_matches_sql(result, medium_dir, statements.load_statement("turn_digests"))


@pytest.mark.parametrize("query", queries.QUERIES.values())
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_conversation_digests_are_empty_without_turns(spark, tmp_path):
    turns = read_table(spark, write_corpus(tmp_path), "conversations")
    assert queries.conversation_digests(turns).collect() == []


def test_query_runs_from_cli(spark, small_dir, tmp_path):
    main(["formatted_conversations", small_dir, str(tmp_path / "out")])
    assert pq.read_table(tmp_path / "out")["text"][0].as_py().startswith("<|im_start|>")
