"""Shared definitions for corpus operators: input schemas, the word pattern and holdout splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the corpus table stored as ``<name>.parquet`` in ``folder``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def text_digest(column: str = "text") -> Column:
    """Hash the text to distinguish documents with a duplicate or null ``doc_id``."""
    return F.xxhash64(text_or_empty(column))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the ``doc_id`` string hashes (CRC-32) to ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unpack_row_with_results(df: DataFrame, *result_columns: str) -> DataFrame:
    """Expand the ``row`` struct and append ``result_columns``, replacing fields of the same name.

    Operators that pass their input through first pack it into this struct, to avoid name
    collisions with their intermediate columns.
    """
    replaced = {name.lower() for name in result_columns}
    fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in fields), *result_columns
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``limit`` labelled documents.

    The sample is deterministic. Multiple labels for a document are resolved by majority vote,
    with ties going to 1; null labels are ignored. If several texts share an id, the
    lexicographically smallest is kept.
    """
    sampled_labels = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg((F.avg("label") >= 0.5).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
