"""Mix sources to target weights using systematic sampling (Madow, 1949)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.corpus import WORD_PATTERN, text_or_empty, unpack_row_with_results
from offblock.llm.ranks import BucketedRanker
from offblock.llm.steps import materialize
from offblock.operators.windows import number_rows, running_total

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Decimal sums are exact, so adjacent documents' sampling intervals have no gaps or overlaps.
_COPIES_TYPE = "decimal(17, 12)"


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Weight sources by name. Unlisted sources, including the null source, get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source") == name, float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.isnull("source"))
        numbered, _ = number_rows(flagged, ["unnamed", "source"], "number")
        weight_index = (F.col("number") % len(weights)).cast("int")
        weight = F.lit([float(weight) for weight in weights])[weight_index]
        return numbered.withColumn("weight", weight).drop("unnamed", "number")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float,
    max_epochs: float,
    seed: int = 0,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every row of ``docs``.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated to sources by
    weight. Targets are capped at ``max_epochs`` times the source size; the excess is redistributed.

    Each document's expected number of copies is target / source_size. The cumulative sum of these
    values per source, shifted by a seeded offset, gives each document an interval, and the document
    is copied once per integer that its interval crosses. Documents are ordered by size, so a
    source's sampled word count differs from its target by less than its longest document.

    Null or empty texts have size 0, long texts are never truncated, and null is a regular source.
    A source with no words gets no copies. Duplicate rows are sampled separately, size ties are
    broken by a hash of id and text, and empty input gives empty output. The four new columns
    overwrite any with the same name. Only the given ``columns`` are shuffled and returned.
    """
    text = text_or_empty()
    sized_docs = docs.select(
        F.struct(*columns).alias("row"),
        "source",
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", text).alias("lot"),
    )
    ranker = BucketedRanker(sized_docs, ["source", "size"], ["lot"])
    buckets = materialize(ranker.cells())
    sources = buckets.groupBy("source").agg(
        F.expr("sum(size * rows)").alias("source_size")
    )
    targets = _allocate_budget(weighting(sources), budget, max_epochs)
    ranked = ranker.ranked(_with_source_offsets(buckets, targets))
    planned = ranked.withColumn("copies", _systematic_sample_copies(seed))
    return unpack_row_with_results(planned, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by the number of copies from ``plan_mix``."""
    nested = docs.select(F.struct("*").alias("original"), "doc_id", "source", "text")
    planned = plan_mix(
        nested, weighting, budget, max_epochs, seed, columns=["original"]
    )
    return planned.select(F.inline(F.array_repeat("original", "copies")))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` by water-filling: weight times a shared scale, up to its cap."""
    cap = F.col("source_size") * float(max_epochs)
    scale, num_capped = 0.0, None
    while True:
        is_capped = cap <= F.col("weight") * scale
        totals = sources.agg(
            F.sum("source_size").alias("size"),
            F.count_if(is_capped).alias("full"),
            F.sum(F.when(is_capped, cap).otherwise(0)).alias("settled"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals.full == num_capped or not totals.open_weight:
            return sources.withColumn("target", F.least(cap, F.col("weight") * scale))
        num_capped = totals.full
        scale = max(scale, (budget * totals.size - totals.settled) / totals.open_weight)


def _with_source_offsets(buckets: DataFrame, targets: DataFrame) -> DataFrame:
    """Join source sizes and targets; offset ``before`` by the source's smaller-document count."""
    join_key = F.struct("source", "size")
    size_offsets = (
        buckets.groupBy("source", "size")
        .agg(F.sum("rows").alias("rows"))
        .withColumn(
            "smaller", running_total("rows", ["source"], "size") - F.col("rows")
        )
        .join(targets.withColumnRenamed("source", "name"), F.expr("source <=> name"))
        .select(join_key.alias("level"), "smaller", "source_size", "target")
    )
    return (
        buckets.join(size_offsets, join_key == F.col("level"))
        .withColumn("before", F.col("before") + F.col("smaller"))
        .drop("level", "smaller")
    )


def _systematic_sample_copies(seed: int) -> Column:
    expected = F.ifnull(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _COPIES_TYPE
    )
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), 10**12) / 10**12).cast(
        _COPIES_TYPE
    )
    prefix_sum = F.col("rank").cast("decimal(18, 0)") * expected + offset
    return (F.floor(prefix_sum + expected) - F.floor(prefix_sum)).cast("int")
