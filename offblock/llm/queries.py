"""Queries that run each operator with production parameters on a folder of corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm import (
    chat,
    katz,
    mixing,
    neighbour_voting,
    packing,
    quality_rules,
    secrets,
    simhash,
    top_k,
)
from offblock.llm.corpus import in_fold, read_table
from offblock.llm.repeats import RepeatIndex
from offblock.llm.text_statistics import COUNTS
from offblock.llm.tokenizing import tokenize_and_split
from offblock.llm.vocabulary import encode_corpus

SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
MIX_PARAMS = {
    "weighting": mixing.cyclic_weights([5, 2, 1]),
    "budget": 1.5,
    "max_epochs": 2,
}
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read quality labels as ``doc_id`` and ``label``, where 1 marks a good document."""
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns, parse them back, and compute counts and hashes per conversation."""
    text = F.col("text")
    turn_texts = F.transform(
        chat.parse_turns(text),
        lambda turn: F.concat_ws("\n", turn.role, turn.content, F.lit("")),
    )
    parsed_segment = F.struct(
        F.isnull("segment").alias("last"),
        "segment",
        turn_texts.alias("turns"),
        chat.extract_trained_texts(text, F.col("loss_spans")).alias("trained"),
    )
    conversations = (
        chat.format_conversations(chat.as_text_parts(turns))
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(parsed_segment)).alias("segments"),
            F.sum(F.length(text)).alias("formatted_chars"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    parsed_turns = F.flatten("segments.turns")
    loss_text = F.array_join(F.flatten("segments.trained"), "")
    return conversations.select(
        "conv_id",
        F.size(parsed_turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(parsed_turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text with its loss spans."""
    return chat.format_conversations(
        chat.as_text_parts(read_table(spark, folder, "conversations"))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz model fit on 6/7 of the corpus."""
    vocabulary, blocks = encode_corpus(
        read_table(spark, folder, "documents"), in_fold(7, 2)
    )
    scores = katz.fit(vocabulary, blocks).score(blocks)
    train_tokens = F.lit(vocabulary.counts.tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a k-NN classifier, holding out a third of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(3, 1)
    model = neighbour_voting.fit(docs, quality_labels(spark, folder).filter(~held_out))
    scored = neighbour_voting.classify(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report bytes removed per document by deduplicating 100-byte substrings, keeping the first."""
    index = RepeatIndex(read_table(spark, folder, "documents"), min_length=100)
    return index.without_repeats().selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = (
        _tokenize_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the sequences described by ``sequence_layout``, including their token ids."""
    packed = packing.pack_pieces(
        _tokenize_documents(docs, tokenizer_dir), SEQUENCE_TOKENS
    )
    return packing.assemble_sequences(packed)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return one row per piece."""
    return sequence_layout(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed and learned quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.learn_rules(docs, quality_labels(spark, folder))
    evaluated = quality_rules.apply_rules(docs, rules)
    return evaluated.select("doc_id", *COUNTS, "base_failed", "kept", "rule")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find credential spans in each document, with counts and a hash of the pattern matches."""
    findings = F.col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(findings, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", formatted)

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return secrets.scan_secrets(docs).select(
        "doc_id",
        *(
            F.size(filter_by_kind(k)).cast("bigint").alias(f"n_{k}")
            for k in secrets.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secrets.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(findings).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector, find the top five other vectors by inner product."""
    vector = top_k.quantize(F.col("embedding"), 256).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector)
    return top_k.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        read_table(spark, folder, "documents"), **SIMHASH_PARAMS
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", fingerprint_hex, "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count for a mix 1.5 times the corpus size."""
    docs = read_table(spark, folder, "documents")
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.plan_mix(docs, **MIX_PARAMS, columns=["doc_id", "source"]).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


QUERIES = {
    query.__name__: query
    for query in (
        formatted_conversations,
        language_model_scores,
        quality_scores,
        repeated_bytes,
        packed_pieces,
        quality_verdicts,
        secret_spans,
        nearest_vectors,
        near_duplicate_groups,
        source_mix,
    )
}
