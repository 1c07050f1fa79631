"""An n-gram language model with Good-Turing discounts and backoff (Katz, 1987).

    P(w | h) = discounted count of hw / count of h        if hw was seen,
               backoff(h) * P(w | h without its first word)   if not.

backoff(h) is the probability mass left over from discounting in context h, divided by the
lower-order mass of the words unseen after h, so each context's probabilities sum to one. The
leftover unigram mass is assigned to the unknown word. No n-grams are pruned.

N-grams and contexts are stored in two tables, partitioned into ``shards`` whose number grows with
the corpus. Keys of all lengths share a table, with shorter keys left-padded with NOTHING.
To score a block of documents, its distinct keys are shuffled to their shards for lookup, and the
values are shuffled back.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm.batches import sizes_to_offsets, concat_ranges
from offblock.llm.shards import (
    cell_row_offsets,
    partition_by_shard,
    distinct,
    lookup_values,
    encode_varints,
    sum_by_key,
    restore_key_order,
    decode_varints,
)
from offblock.llm.steps import materialize
from offblock.llm.vocabulary import END, NOTHING, START, Vocabulary, WordCounts
from offblock.sources.storage import Storage

SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "base_score double, score double"
)

# Discounted counts are multiples of 1 / _FIXED_POINT_SCALE, so their sums are exact in any order.
_FIXED_POINT_SCALE = 1 << 16
# Standard Katz does not discount high counts. A context with only high counts would then have no
# leftover mass, giving unseen words zero probability, so apply a small nominal discount.
_TOKEN_DISCOUNT = 0.01
# Used when a count's Good-Turing estimate is invalid, as happens with a tiny corpus.
_FALLBACK_DISCOUNT = 0.5
_CELL_SCHEMA = "shard bigint, cell binary"
_NGRAMS, _CONTEXTS = 0, 1


@dataclass(frozen=True)
class ModelParameters:
    """Model parameters that are small enough to send to every task.

    ``discounts[n][count]`` is subtracted from an n-gram's count. The last entry also applies to
    all higher counts.
    """

    order: int
    shards: int
    word_counts: WordCounts
    discounts: Sequence[Sequence[float]] = ()

    def discounted(self, length: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
        table = np.ceil(np.array(self.discounts) * _FIXED_POINT_SCALE).astype(np.int64)
        return (
            counts * _FIXED_POINT_SCALE
            - table[length, np.minimum(counts, table.shape[1] - 1)]
        )

    def unigram_probability(self, counts: np.ndarray) -> np.ndarray:
        total = self.word_counts.tokens * _FIXED_POINT_SCALE
        if not total:
            return np.ones(len(counts))
        count, num_types = np.array(self.word_counts.spectrum).T
        leftover_mass = total - self.discounted(1, count) @ num_types
        return np.where(counts > 0, self.discounted(1, counts), leftover_mass) / total


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: counts in ``ngrams``, context counts and backoff weights in ``contexts``."""

    vocabulary: Vocabulary
    ngrams: DataFrame
    contexts: DataFrame
    parameters: ModelParameters

    def score(self, blocks: DataFrame) -> DataFrame:
        """Score documents encoded with this model's vocabulary, returning ``SCORES_SCHEMA`` rows.

        ``score`` is the log10 probability of the words and the end token; ``base_score`` is the
        same under a unigram model with add-one smoothing. A null or empty text has only the end
        token. Duplicate rows and rows with a null id are counted and scored normally. A model
        trained on no text assigns all probability to the unknown word, so every score is 0. Long
        texts are not truncated, and empty input returns no rows.
        """
        parameters = self.parameters
        requests = _flat_map_rows(
            blocks,
            f"{_CELL_SCHEMA}, table bigint, block bigint",
            _build_lookup_requests,
            parameters,
        )
        ngrams = self.ngrams.selectExpr("shard", "cell", f"{_NGRAMS}L AS table")
        tables = ngrams.union(
            self.contexts.selectExpr("shard", "cell", f"{_CONTEXTS}L")
        )
        responses = materialize(
            requests.groupBy("table", "shard")
            .cogroup(tables.groupBy("table", "shard"))
            .applyInArrow(
                lambda shard_requests, shard: _resolve_lookup_requests(
                    shard_requests, shard, parameters
                ),
                requests.schema,
            )
        )
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(
                lambda block, block_responses: _score_block(
                    block, block_responses, parameters
                ),
                SCORES_SCHEMA,
            )
        )

    def ngram_counts(self) -> DataFrame:
        """Decode the n-gram table into rows of vocabulary ``ids`` and ``count``."""
        return _unpack_table(self.ngrams, self.parameters.order, count=np.int64)

    def backoff_weights(self) -> DataFrame:
        """Decode the context table into rows of ``ids``, ``count`` and ``backoff``."""
        return _unpack_table(
            self.contexts, self.parameters.order - 1, count=np.int64, backoff=float
        )

    def save(self, folder: str) -> None:
        """Save the model to a new folder."""
        tables = {
            "words": self.vocabulary.words,
            "ngrams": self.ngrams,
            "contexts": self.contexts,
        }
        for name, df in tables.items():
            materialize(df, f"{folder}/{name}")
        storage = Storage(self.ngrams.sparkSession)
        storage.write_record(f"{folder}/parameters", asdict(self.parameters))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        record = Storage(spark).read_record(f"{folder}/parameters")
        counts = WordCounts(**record["word_counts"])
        words, ngrams, contexts = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("words", "ngrams", "contexts")
        )
        parameters = ModelParameters(**record | {"word_counts": counts})
        return cls(Vocabulary(words, counts), ngrams, contexts, parameters)


def fit(
    vocabulary: Vocabulary,
    blocks: DataFrame,
    order: int = 2,
    max_discounted_count: int = 5,
    keys_per_shard: int = 1_000_000,
) -> KatzModel:
    """Fit a model on the documents in ``blocks`` that are not held out. See ``encode_corpus``.

    ``order`` must be at least 2. Counts up to ``max_discounted_count`` get Good-Turing discounts.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of 2 or more")
    num_tokens = (
        blocks.select(F.explode("sizes").alias("size"))
        .agg(F.expr("sum(size + 1)"))
        .first()[0]
    )
    num_shards = (num_tokens or 0) * (order - 1) // keys_per_shard + 1
    layout = ModelParameters(order, num_shards, vocabulary.counts)
    ngrams = materialize(
        _flat_map_rows(blocks, _CELL_SCHEMA, _count_block, layout)
        .groupBy("shard")
        .applyInArrow(
            lambda cells: _merge_counts(cells, order, max_discounted_count),
            f"{_CELL_SCHEMA}, spectrum array<struct<count: bigint, kinds: bigint, length: bigint>>",
        )
    )

    spectra = [Counter() for _ in range(order + 1)]
    higher_orders = (
        ngrams.select(F.inline("spectrum"))
        .groupBy("length", "count")
        .sum("kinds")
        .collect()
    )
    for length, count, num_types in [
        *higher_orders,
        *((1, *pair) for pair in vocabulary.counts.spectrum),
    ]:
        spectra[length][count] += num_types
    discounts = [
        good_turing_discounts(spectrum, max_discounted_count) for spectrum in spectra
    ]
    parameters = replace(layout, discounts=discounts)

    contexts = materialize(
        _flat_map_rows(
            ngrams.select("cell"), _CELL_SCHEMA, _aggregate_context_counts, parameters
        )
        .groupBy("shard")
        .applyInArrow(
            lambda cells: _compute_backoff_weights(cells, parameters), _CELL_SCHEMA
        )
    )
    return KatzModel(vocabulary, ngrams.drop("spectrum"), contexts, parameters)


def good_turing_discounts(spectrum: Counter, max_count: int) -> list[float]:
    """Return the discount for each count from 0 to ``max_count`` + 1.

    ``spectrum[count]`` is the number of distinct n-grams with that count.
    """

    def compute_discount(count: int) -> float:
        cutoff_mass = (max_count + 1) * spectrum[max_count + 1]
        if not spectrum[count] or spectrum[1] <= cutoff_mass:
            return _FALLBACK_DISCOUNT
        adjusted_count = (count + 1) * spectrum[count + 1] / spectrum[count]
        discount = (count - adjusted_count) / (1 - cutoff_mass / spectrum[1])
        return (
            discount
            if 0 < discount <= count - 1 / _FIXED_POINT_SCALE
            else _FALLBACK_DISCOUNT
        )

    return [0.0, *map(compute_discount, range(1, max_count + 1)), _TOKEN_DISCOUNT]


def _flat_map_rows(
    df: DataFrame, schema: str, func: Callable[..., Iterable[dict]], *args
) -> DataFrame:
    """Apply ``func`` to each row (one block or shard) and flatten the results."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from map(pa.record_batch, func(batch.slice(row, 1), *args))

    return df.mapInArrow(map_partition, schema)


def _unpack_table(table: DataFrame, key_width: int, **dtypes: type) -> DataFrame:
    def decode_shard(shard: pa.RecordBatch) -> Iterator[dict]:
        keys, values = np.hsplit(
            decode_varints(shard["cell"], key_width + len(dtypes)), [key_width]
        )
        ids = pa.ListArray.from_arrays(
            sizes_to_offsets(_ngram_lengths(keys)), keys[keys != NOTHING]
        )
        typed = (
            column.view(dtype)
            for column, dtype in zip(values.T, dtypes.values(), strict=True)
        )
        yield {"ids": ids} | dict(zip(dtypes, typed, strict=True))

    columns = (
        f"{name} {'double' if dtype is float else 'bigint'}"
        for name, dtype in dtypes.items()
    )
    return _flat_map_rows(
        table, ", ".join(["ids array<bigint>", *columns]), decode_shard
    )


def _document_lengths(block: pa.RecordBatch) -> np.ndarray:
    """Return each document's token count, including the end token."""
    return block["sizes"][0].values.to_numpy() + 1


def _build_ngram_keys(block: pa.RecordBatch, order: int) -> np.ndarray:
    """Build ``keys[d, t]``: the n-gram ending at token t, with its first d words dropped."""
    sizes = _document_lengths(block)
    tokens = np.insert(
        decode_varints(block["tokens"], 1)[:, 0], np.cumsum(sizes - 1), END
    )
    keys = np.full((order - 1, len(tokens), order), NOTHING)
    for lag in range(order):
        lagged = np.roll(tokens, lag)
        lagged[concat_ranges(sizes_to_offsets(sizes)[:-1], np.minimum(sizes, lag))] = (
            START
        )
        keys[: order - lag, :, order - 1 - lag] = lagged
    return keys


def _ngram_lengths(keys: np.ndarray) -> np.ndarray:
    return sum(ids != NOTHING for ids in keys.T)


def _drop_first_word(keys: np.ndarray) -> np.ndarray:
    """Return a copy of the keys with the first word of each replaced by padding."""
    lower_order_keys = keys.copy()
    lower_order_keys[np.arange(len(keys)), keys.shape[1] - _ngram_lengths(keys)] = (
        NOTHING
    )
    return lower_order_keys


def _count_block(block: pa.RecordBatch, layout: ModelParameters) -> Iterator[dict]:
    is_training = np.repeat(
        ~block["held_out"][0].values.to_numpy(False), _document_lengths(block)
    )
    keys = (
        _build_ngram_keys(block, layout.order)
        .compress(is_training, axis=1)
        .reshape(-1, layout.order)
    )
    yield partition_by_shard(
        *sum_by_key(keys, np.ones((len(keys), 1), np.int64)), layout.shards
    )


def _merge_counts(cells: pa.Table, order: int, max_count: int) -> pa.Table:
    """Merge a shard's partial n-gram counts and compute its low-count spectrum for each length."""
    keys, counts = sum_by_key(
        *np.hsplit(decode_varints(cells["cell"], order + 1), [order])
    )
    lengths = _ngram_lengths(keys)
    capped = np.minimum(counts[:, 0], max_count + 2)
    spectrum = [
        {"count": count, "kinds": num_types, "length": length}
        for length in range(2, order + 1)
        for count, num_types in enumerate(
            np.bincount(capped[lengths == length]).tolist()
        )
    ]
    cell = encode_varints(np.hstack([keys, counts]))
    return pa.table({"shard": cells["shard"][:1], "cell": cell, "spectrum": [spectrum]})


def _aggregate_context_counts(
    shard: pa.RecordBatch, model: ModelParameters
) -> Iterator[dict]:
    """Aggregate this shard's n-grams by context, summing their counts, leftover mass and
    discounted lower-order counts."""
    keys, values = np.hsplit(
        decode_varints(shard["cell"], model.order + 1), [model.order]
    )
    lengths = _ngram_lengths(keys)
    counts = values[:, 0]
    lower_order_counts = _lookup_lower_order_counts(keys, values, model.word_counts)
    leftover_mass = counts * _FIXED_POINT_SCALE - model.discounted(lengths, counts)
    sums = np.column_stack(
        [counts, leftover_mass, model.discounted(lengths - 1, lower_order_counts)]
    )
    yield partition_by_shard(*sum_by_key(keys[:, :-1], sums), model.shards)


def _compute_backoff_weights(cells: pa.Table, model: ModelParameters) -> pa.Table:
    """Build one shard of the context table, storing backoff weights as int64 bit patterns."""
    key_width = model.order - 1
    keys, sums = sum_by_key(
        *np.hsplit(decode_varints(cells["cell"], key_width + 3), [key_width])
    )
    counts, leftover_mass, lower_order_seen_mass = sums.T
    lower_order_counts = _lookup_lower_order_counts(keys, sums, model.word_counts)
    lower_order_counts[_ngram_lengths(keys) == 1] = model.word_counts.tokens
    backoff = (leftover_mass / counts) / (
        (lower_order_counts * _FIXED_POINT_SCALE - lower_order_seen_mass)
        / lower_order_counts
    )
    cell = encode_varints(np.column_stack([keys, counts, backoff.view(np.int64)]))
    return pa.table({"shard": cells["shard"][:1], "cell": cell})


def _lookup_lower_order_counts(
    keys: np.ndarray, values: np.ndarray, word_counts: WordCounts
) -> np.ndarray:
    """Look up each key's lower-order count. That key is either a unigram or in the same shard."""
    counts = word_counts.of(keys[:, -1])
    needs_lookup = _ngram_lengths(keys) > 2
    counts[needs_lookup] = lookup_values(
        keys, values, _drop_first_word(keys[needs_lookup])
    )[:, 0]
    return counts


def _distinct_lookup_keys(
    keys: np.ndarray, table: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct keys for ``table`` and inverse indices aligned with ``keys``."""
    order = keys.shape[2]
    lookup_keys, inverse = distinct(
        keys.reshape(-1, order)[:, : _key_value_widths(table, order)[0]]
    )
    return lookup_keys, inverse.reshape(keys.shape[:2])


def _key_value_widths(table: int, order: int) -> tuple[int, int]:
    """Return the number of key columns and value columns in a table."""
    return (order, 1) if table == _NGRAMS else (order - 1, 2)


def _build_lookup_requests(
    block: pa.RecordBatch, model: ModelParameters
) -> Iterator[dict]:
    keys = _build_ngram_keys(block, model.order)
    for table in (_NGRAMS, _CONTEXTS):
        lookup_keys, _ = _distinct_lookup_keys(keys, table)
        cells = partition_by_shard(lookup_keys, lookup_keys[:, :0], model.shards)
        routing = {"table": table, "block": block["block"][0].as_py()}
        yield cells | {
            name: np.full(len(cells["cell"]), value) for name, value in routing.items()
        }


def _resolve_lookup_requests(
    requests: pa.Table, shard: pa.Table, model: ModelParameters
) -> pa.Table:
    if not len(requests):
        return requests
    key_width, value_width = _key_value_widths(
        requests["table"][0].as_py(), model.order
    )
    shard_data = np.hsplit(
        decode_varints(shard["cell"], key_width + value_width), [key_width]
    )
    values = lookup_values(*shard_data, decode_varints(requests["cell"], key_width))
    cells = encode_varints(values, cell_row_offsets(requests["cell"], key_width))
    return requests.set_column(requests.column_names.index("cell"), "cell", cells)


def _score_block(
    block: pa.Table, responses: pa.Table, model: ModelParameters
) -> pa.Table:
    keys = _build_ngram_keys(block, model.order)

    def decode_responses(table: int) -> np.ndarray:
        lookup_keys, inverse = _distinct_lookup_keys(keys, table)
        cells = responses.filter(responses["table"].to_numpy() == table).sort_by(
            "shard"
        )["cell"]
        values = decode_varints(cells, _key_value_widths(table, model.order)[1])
        return restore_key_order(lookup_keys, values, model.shards).T.take(
            inverse, axis=1
        )

    (counts,), (context_counts, backoffs) = decode_responses(_NGRAMS), decode_responses(
        _CONTEXTS
    )
    unigrams = model.word_counts
    word_counts = unigrams.of(keys[0, :, -1])

    def compute_probability(length: int) -> np.ndarray:
        """Return each token's probability given the previous ``length`` - 1 tokens."""
        if length == 1:
            return model.unigram_probability(word_counts)
        level = model.order - length
        totals = context_counts[level]
        seen_prob = model.discounted(length, counts[level]) / (
            np.maximum(totals, 1) * _FIXED_POINT_SCALE
        )
        backoff = np.where(totals > 0, backoffs[level].view(float), 1)
        return np.where(
            counts[level] > 0, seen_prob, backoff * compute_probability(length - 1)
        )

    sizes = _document_lengths(block)
    per_token = {
        "n_known": (word_counts > 0).astype(np.int64),
        "base_score": np.log10(
            (word_counts + 1) / (unigrams.tokens + unigrams.distinct + 1)
        ),
        "score": np.log10(compute_probability(model.order)),
    }
    sums = {
        name: np.add.reduceat(metric, sizes_to_offsets(sizes)[:-1])
        for name, metric in per_token.items()
    }
    docs = {
        "doc_id": block["doc_ids"][0].values,
        "held_out": block["held_out"][0].values,
    }
    return pa.table(docs | {"n_tokens": sizes} | sums)
