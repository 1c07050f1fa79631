"""Deterministic, exact-size stratified sampling that is independent of row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.operators.joins import join_lookup
from offblock.operators.windows import running_total
from offblock.sources.scratch import materialize

# A row sampled more times than this is exploded in several chunks.
_MAX_COPIES_PER_CHUNK = 100_000

_FINGERPRINT_COLUMNS = ("_hash", "_check")


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample k = ceil(n / one_in) of each stratum's n rows, and add ``sample_weight`` = n / k.

    Uses systematic sampling: each stratum is ordered by row hash, and k evenly spaced positions are
    selected from a random offset. Every row has inclusion probability k / n, and duplicates sort
    together, so they are sampled proportionally. Only 128-bit fingerprints are shuffled until the
    sample has been selected.
    """
    hashed_df = _with_fingerprint(df, seed)
    sampled_df = materialize(
        _sample_fingerprints(_rank_fingerprints(hashed_df, strata), one_in, seed)
    )
    return (
        join_lookup(hashed_df, sampled_df, _FINGERPRINT_COLUMNS, "inner")
        .distinct()
        .withColumn(
            "_done",
            F.expr(f"explode(sequence(0, _draws - 1, {_MAX_COPIES_PER_CHUNK}))"),
        )
        .withColumn("_piece", F.expr(f"least(_draws - _done, {_MAX_COPIES_PER_CHUNK})"))
        .withColumn("_copy", F.expr("explode(sequence(1, _piece))"))
        .select(*df.columns, "sample_weight")
    )


def _with_fingerprint(df: DataFrame, seed: int) -> DataFrame:
    quoted_cols = [f"`{name}`" for name in df.columns]
    # xxhash64 skips nulls, so the positions of null columns must be hashed as well.
    null_markers = [
        f"if({name} IS NULL, {i}, NULL)" for i, name in enumerate(quoted_cols)
    ]
    hash_exprs = [
        f"xxhash64({seed}, {i}, _gaps, {', '.join(quoted_cols)}) AS {column}"
        for i, column in enumerate(_FINGERPRINT_COLUMNS)
    ]
    return df.selectExpr(
        "*", f"xxhash64({', '.join(null_markers)}) AS _gaps"
    ).selectExpr("*", *hash_exprs)


def _rank_fingerprints(hashed_df: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Return each fingerprint's ``copies``, cumulative count ``place`` and stratum size ``n``.

    Cumulative counts are built from per-hash-range totals, so large strata are sorted across tasks.
    """
    num_partitions = int(
        hashed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts_df = (
        hashed_df.groupBy(F.struct(*strata).alias("stratum"), *_FINGERPRINT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "range",
            F.shiftright(_FINGERPRINT_COLUMNS[0], 64 - num_partitions.bit_length()),
        )
    )
    offsets_df = (
        counts_df.groupBy("stratum", "range")
        .agg(F.sum("copies").alias("size"))
        .withColumn(
            "before", running_total("size", ["stratum"], "range") - F.col("size")
        )
        .withColumn("n", F.sum("size").over(Window.partitionBy("stratum")))
    )
    return (
        counts_df.withColumn(
            "within",
            running_total("copies", ["stratum", "range"], *_FINGERPRINT_COLUMNS),
        )
        .join(offsets_df, ["stratum", "range"])
        .selectExpr(
            "stratum", *_FINGERPRINT_COLUMNS, "copies", "before + within AS place", "n"
        )
    )


def _sample_fingerprints(ranked_df: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Return the sampled fingerprints and the number of times each was drawn."""

    def cumulative_draws(rank: str) -> str:
        """Build SQL for ``(rank * k + start) div n``, rearranged so no product can overflow."""
        return f"({rank} + ({rank} * spare + start * {one_in}) div n) div {one_in}"

    return (
        ranked_df.withColumn("k", F.expr(f"(n + {one_in} - 1) div {one_in}"))
        .selectExpr(
            "*", f"k * {one_in} - n spare", f"pmod(xxhash64({seed}, stratum), n) start"
        )
        .selectExpr(
            *_FINGERPRINT_COLUMNS,
            f"{cumulative_draws('place')} - {cumulative_draws('(place - copies)')} AS _draws",
            "n / k AS sample_weight",
        )
        .filter("_draws > 0")
    )
