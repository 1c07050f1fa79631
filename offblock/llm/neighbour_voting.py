"""Document classification by k-nearest-neighbour (k-NN) voting.

Documents are compared by cosine similarity in a latent semantic space (Deerwester et al., 1990).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.batches import slice_by_bytes, rebatch_by_text_size
from offblock.llm.corpus import labelled_sample, text_or_empty, unpack_row_with_results
from offblock.llm.terms import NUM_FEATURES, count_terms, compute_tfidf, normalize_rows

_TEXT_BYTES_PER_BATCH = 256 << 10
_DOCUMENTS_PER_BLOCK = 128


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: IDF weights, a latent space projection and labelled unit vectors."""

    rarity: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vote(self, texts: pa.Array, num_neighbours: int) -> np.ndarray:
        """Return the similarity-weighted fraction of label 1 among each text's nearest examples."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        embeddings = normalize_rows(
            compute_tfidf(count_terms(texts), self.rarity) @ self.basis
        )
        kth_index = -min(num_neighbours, len(self.labels))
        scores = np.full(len(texts), self.labels.mean())
        for start in range(0, len(texts), _DOCUMENTS_PER_BLOCK):
            block = slice(start, start + _DOCUMENTS_PER_BLOCK)
            similarities = embeddings[block] @ self.examples.T
            # The tolerance keeps identical examples tied regardless of float summation order.
            threshold = (
                np.partition(similarities, kth_index, axis=1)[:, [kth_index]] - 1e-12
            )
            similarities *= similarities >= np.maximum(threshold, 0)
            total_weight = similarities.sum(axis=1)
            np.divide(
                similarities @ self.labels,
                total_weight,
                out=scores[block],
                where=total_weight > 0,
            )
        return scores.round(9)


def fit(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4096, dimensions: int = 48
) -> NeighbourModel:
    """Fit a model on ``labels`` (doc_id, label 0 or 1).

    IDF is computed over all of ``docs``. The latent space and reference vectors use at most
    ``max_examples`` labelled documents, which bounds the data collected and later broadcast.
    """
    idf = _compute_idf(docs)
    sample = labelled_sample(docs, labels, max_examples)
    vectorized = sample.mapInArrow(
        _vectorize_batches, "doc_id bigint, label int, counts array<float>"
    )
    table = vectorized.toArrow().sort_by("doc_id")
    counts = (
        table["counts"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_FEATURES)
    )
    tfidf = compute_tfidf(counts.astype(float), idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    basis = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:].copy()
    sample_labels = table["label"].to_numpy().astype(float)
    return NeighbourModel(idf, basis, normalize_rows(tfidf @ basis), sample_labels)


def classify(
    docs: DataFrame, model: NeighbourModel, num_neighbours: int = 7
) -> DataFrame:
    """Add a ``score`` between 0 and 1 and a ``predicted`` label to every row of ``docs``.

    Each score depends only on the row's full text. All examples tied with the k-th neighbour vote.
    Null or empty texts have no neighbours and get the fraction of examples with label 1; a model
    with no examples returns 0.5. Duplicate rows are preserved, and empty input gives empty output.
    The two new columns overwrite any with the same name; other columns pass through unchanged.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def vote(texts: pa.Array) -> pa.Array:
        local_model = NeighbourModel(**broadcast_model.value)
        chunks = (texts[rows] for rows in slice_by_bytes(texts, _TEXT_BYTES_PER_BATCH))
        return pa.array(
            np.concatenate(
                [local_model.vote(chunk, num_neighbours) for chunk in chunks]
            )
        )

    scored = docs.select(
        F.struct("*").alias("row"), vote(text_or_empty()).alias("score")
    )
    predictions = scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    return unpack_row_with_results(predictions, "score", "predicted")


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute inverse document frequencies. An extra sentinel term holds the document count."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            doc_freqs += np.append(
                np.count_nonzero(count_terms(batch["text"]), axis=0), len(batch)
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    texts = docs.select(text_or_empty().alias("text"))
    totals = (
        texts.mapInArrow(count_doc_freqs, "term bigint, holders bigint")
        .groupBy("term")
        .sum("holders")
    )
    doc_freq_by_term = dict(totals.collect())
    doc_freqs = np.array(
        [doc_freq_by_term.get(term, 0) for term in range(NUM_FEATURES + 1)]
    )
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _vectorize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        counts = pa.array(list(count_terms(batch["text"]).astype(np.float32)))
        doc_ids = batch["doc_id"].cast(pa.int64())
        yield pa.record_batch(
            {"doc_id": doc_ids, "label": batch["label"], "counts": counts}
        )
