"""Test each stage of the corpus pipeline. The texts and the credential are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from offblock.llm.corpus import read_table
from offblock.llm.steps import materialize
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(17)
    clean_texts = [generate_text(rng, 120) for _ in range(30)]
    noisy_texts = [generate_text(rng, 120).replace(" ", "$$$ ") for _ in range(20)]
    text_before_secret = generate_text(rng, 120)
    texts = [
        *clean_texts,
        *noisy_texts,
        "too short",
        clean_texts[0].replace("k", "K"),
        f"{text_before_secret} passwd: hunter22",
    ]
    docs = [
        {"doc_id": n, "text": text, "source": "abc"[n % 3], "n_chars": len(text)}
        for n, text in enumerate(texts)
    ]
    labels = [{"doc_id": n, "quality": int(n < 30)} for n in range(5, 45)]
    data_dir = write_corpus(tmp_path, documents=docs, labels=labels)

    results = [read_table(spark, data_dir, "documents")]
    for stage in STAGES.values():
        results.append(materialize(stage(spark, results[-1], data_dir)))
    input_df, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = results
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    assert collect_by_id(filtered_df).keys() == {*range(30), 51, 52}
    assert collect_by_id(deduplicated_df).keys() == {*range(30), 52}
    redacted_text = f"{text_before_secret} [REDACTED]"
    assert set(collect_rows(redacted_df)) - set(collect_rows(deduplicated_df)) == {
        (52, redacted_text, None, "b", len(redacted_text))
    }
    assert redacted_df.count() == 31

    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert {copies[n] for n in range(0, 30, 3)} == {2}
    assert {copies[n] for n in range(2, 30, 3)} == {0, 1}
    assert (
        Counter(row.doc_id for row in packed_df.filter("piece = 0").collect()) == copies
    )
    assert_same_rows(corpus_pipeline.run(spark, data_dir), collect_rows(packed_df))


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("quality_rules", range(2, 3)),
        ("simhash_near_dedup", range(9, 10)),
        ("secret_scans", range(24, 25)),
        ("source_mixing", range(36, 37)),
        ("best_fit_packing", range(100, 400)),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, rows):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(18), 20_000)]
    edge_case_docs = [{"doc_id": n, "text": text} for n, text in enumerate(texts)] + [
        {}
    ]
    data_dir = write_corpus(tmp_path, documents=edge_case_docs * 2)
    docs_df = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "row kept before size length"
    )
    assert len(STAGES[name](spark, docs_df, data_dir).collect()) in rows
    assert STAGES[name](spark, docs_df.filter("doc_id < 0"), data_dir).collect() == []
