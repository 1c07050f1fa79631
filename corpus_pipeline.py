"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialized as Parquet before the next starts.
All but the last return the columns of ``documents``. Every stage drops extra columns, never
truncates long texts, follows its operator's null handling, and returns no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm import mixing, quality_rules, secrets, simhash
from offblock.llm.corpus import read_table
from offblock.llm.queries import (
    MIX_PARAMS,
    SIMHASH_PARAMS,
    quality_labels,
    sequence_layout,
    training_sequences,
)
from offblock.llm.steps import materialize
from offblock.session import start_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and documents that fail the fixed rules or those learned from ``labels``."""
    rules = quality_rules.learn_rules(docs, quality_labels(spark, sf_dir))
    return (
        quality_rules.apply_rules(docs.select(COLUMNS), rules)
        .filter("kept")
        .select(COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs.select(COLUMNS), **SIMHASH_PARAMS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update n_chars on changed rows. Drops no rows."""
    redacted = secrets.redact_secrets(
        docs.select(*COLUMNS, F.col("text").alias("before"))
    )
    n_chars = F.when(F.col("text") != F.col("before"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated rows keep their id."""
    return mixing.mix_sources(docs.select(COLUMNS), **MIX_PARAMS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including repeats, into sequences. Returns one row per chunk."""
    return sequence_layout(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _apply_stages(STAGES, spark, sf_dir)


def main() -> None:
    """Like ``run``, but write the packed sequences with their token ids."""
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    parser.add_argument("--tokenizer-dir", help="by default $TOKENIZER_DIR")
    args = parser.parse_args()
    docs = _apply_stages(STAGES[:-1], start_session(), args.tables)
    training_sequences(docs, args.tokenizer_dir).write.parquet(args.output)


def _apply_stages(stages: list[tuple], spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main()
