"""Skew-tolerant joins between a large DataFrame and a lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.schemas import BIGINT, struct
from offblock.session import create_small_df
from offblock.sources.scratch import materialize

# Number of hash buckets used to measure key skew. Bounds the data collected or broadcast.
_NUM_BUCKETS = 4096

# Maximum Bloom filter size in 64-bit words: 4 MiB of bits, regardless of the lookup size.
_FILTER_WORDS = 1 << 19


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, which for a plain scan is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    weigh: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on the shared ``keys`` columns.

    A lookup within the broadcast threshold is broadcast, so ``rows`` is not shuffled. Larger
    lookups use a shuffle join with skewed keys, including null, salted across tasks. Detecting skew
    takes an extra scan of the keys. Pass ``weigh`` to scan a cheaper DataFrame than ``rows``; its
    optional ``_weight`` column gives the number of rows that each row represents.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    if rows.isStreaming:
        # A stream's skew cannot be measured up front; AQE splits the skewed keys in each batch.
        return rows.join(lookup, list(keys), how)
    bucket = F.pmod(F.xxhash64(*keys), _NUM_BUCKETS)
    skewed_buckets = F.broadcast(
        _heavy_buckets(rows if weigh is None else weigh, bucket)
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        bucketed_df = df.join(
            skewed_buckets, bucket == F.col("_bucket"), "left"
        ).fillna(1, "_splits")
        return bucketed_df.selectExpr(
            "* EXCEPT (_bucket, _splits)", f"{salt_expr} AS _salt"
        )

    # Salt by input partition ID: it is stable across task retries and also spreads duplicate rows.
    left = with_salt(rows, "spark_partition_id() % _splits")
    right = with_salt(lookup, "explode(sequence(0, _splits - 1))")
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def join_sparse(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, semi or anti ``join_lookup`` where few rows are expected to match.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the rows that pass it are shuffled for the exact join.
    """
    # Equal values of different types have different hashes.
    if (
        fits_broadcast(lookup)
        or rows.select(*keys).dtypes != lookup.select(*keys).dtypes
    ):
        return join_lookup(rows, lookup, keys, how)
    key_hash = F.xxhash64(*keys).alias("_hash")
    word_index = F.expr(f"pmod(_hash >> 18, {_FILTER_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    words = (
        lookup.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    bloom_filter = F.broadcast(materialize(words))
    probed_df = rows.select("*", key_hash).join(
        bloom_filter, word_index == F.col("_word"), "left"
    )
    might_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask

    def filter_rows(condition: Column) -> DataFrame:
        return probed_df.filter(condition).drop("_hash", "_word", "_bits")

    joined_df = join_lookup(filter_rows(might_match), lookup, keys, how)
    return (
        joined_df.unionByName(filter_rows(~might_match))
        if how == "left_anti"
        else joined_df
    )


def _heavy_buckets(rows: DataFrame, bucket: Column) -> DataFrame:
    """Return each skewed ``_bucket`` with ``_splits``, its size as a multiple of the average.

    Lookup rows are replicated once per split, which at most doubles a uniformly distributed lookup.
    """
    size_expr = F.sum("_weight") if "_weight" in rows.columns else F.count("*")
    bucket_sizes = dict(rows.groupBy(bucket).agg(size_expr).collect())
    total = sum(bucket_sizes.values())
    splits = {
        bucket_id: size * _NUM_BUCKETS // total
        for bucket_id, size in bucket_sizes.items()
    }
    skewed_buckets = [
        (bucket_id, count) for bucket_id, count in splits.items() if count > 1
    ]
    return create_small_df(
        rows.sparkSession, skewed_buckets, struct(_bucket=BIGINT, _splits=BIGINT)
    )
