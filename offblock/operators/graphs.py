"""Reachability over many graphs at once. Edges have ``source`` and ``target`` columns, and
``graph_keys`` lists the non-null columns that identify a graph. Each iteration takes a few shuffles
and is materialized. No single task ever holds an entire graph or all edges of a high-degree node.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.joins import join_lookup
from offblock.operators.windows import with_running_total
from offblock.sources.scratch import checkpoint, materialize


def hop_counts(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Compute the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    Uses multi-source breadth-first search. Sources are encoded as bits of 64-bit words (Then et
    al., 2014), so a high-degree node propagates one word per edge instead of one row per source.
    """
    edges = materialize(edges.select(*graph_keys, "source", "target").distinct())
    distinct_sources = (
        edges.select(*graph_keys, "source").distinct().withColumn("one", F.lit(1))
    )
    source_bits = materialize(
        with_running_total(distinct_sources, "one", graph_keys, ["source"], "place")
        .withColumn("number", F.col("place") - 1)
        .selectExpr(
            *graph_keys,
            "source",
            "number div 64 AS word",
            "shiftleft(1L, number % 64) AS bit",
        )
    )
    state = source_bits.selectExpr(
        *graph_keys, "source AS node", "word", "bit AS seen", "bit AS fresh"
    )
    frontiers = []
    while True:
        messages = (
            state.filter("fresh <> 0")
            .join(edges.withColumnRenamed("source", "node"), [*graph_keys, "node"])
            .selectExpr(*graph_keys, "target", "word", "0L", "fresh")
        )
        state = checkpoint(
            state.union(messages)
            .groupBy(*graph_keys, "node", "word")
            .agg(F.expr("bit_or(seen) AS known"), F.expr("bit_or(fresh) AS offered"))
            .selectExpr(
                *graph_keys,
                "node",
                "word",
                "known | offered seen",
                "offered & ~known fresh",
            )
        )
        frontiers.append(
            state.filter("fresh <> 0").withColumn("hops", F.lit(len(frontiers) + 1))
        )
        if frontiers[-1].isEmpty():
            break
    return (
        reduce(DataFrame.union, frontiers)
        .withColumn(
            "bit", F.expr("explode(transform(sequence(0, 63), n -> shiftleft(1L, n)))")
        )
        .filter("fresh & bit <> 0")
        .join(source_bits, [*graph_keys, "word", "bit"])
        .selectExpr(*graph_keys, "source", "node AS target", "bigint(hops) AS hops")
    )


def connected_components(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Label each connected ``node`` with its ``component``, identified by its smallest node.

    Edges are treated as undirected. Alternating large-star and small-star steps (Kiveris et al.,
    2014) transform each component into a star. The number of iterations is logarithmic in the
    component size.
    """
    node_keys = [*graph_keys, "node"]
    min_neighbour = F.min("other").alias("least")
    pairs = edges.filter("source <> target").selectExpr(
        *graph_keys, "source AS node", "target AS other"
    )
    while True:
        symmetric_edges = pairs.selectExpr(
            *graph_keys, "stack(2, node, other, other, node) AS (node, other)"
        )
        neighbours = materialize(symmetric_edges.distinct())
        node_stats = neighbours.groupBy(node_keys).agg(
            F.least("node", F.min("other")).alias("component"),
            F.count("*").alias("degree"),
        )
        if node_stats.filter("component < node AND degree > 1").isEmpty():
            return node_stats.drop("degree")
        larger_neighbours = join_lookup(
            neighbours.filter("other > node"), node_stats, node_keys, "inner"
        )
        large_star = materialize(
            larger_neighbours.selectExpr(
                *graph_keys, "other AS node", "component AS other"
            )
        )
        small_star = join_lookup(
            large_star,
            large_star.groupBy(node_keys).agg(min_neighbour),
            node_keys,
            "inner",
        )
        pairs = small_star.selectExpr(
            *graph_keys, "if(other = least, node, other) node", "least other"
        )


def earliest_arrivals(
    legs: DataFrame, graph_keys: Sequence[str], start: str, change: int
) -> DataFrame:
    """Return every ``node`` reachable from ``start`` through connecting legs, with its earliest
    ``arrival`` and its minimum ``hops``, each minimised independently.

    Legs have a ``departure`` and an ``arrival``, and ``change`` is the minimum connection time.
    Iteration k covers paths of k legs and expands only the arrivals that just improved. Legs are
    not assumed to arrive after they depart, since local times do not guarantee that.
    """
    legs = materialize(
        legs.filter(F.col("target") != F.lit(start))
        .groupBy(*graph_keys, F.col("source").alias("node"), "target", "departure")
        .agg(F.min("arrival").alias("next_arrival"))
    )
    candidates = legs.filter(F.col("node") == F.lit(start)).selectExpr(
        *graph_keys,
        "target AS node",
        "next_arrival AS arrival",
        "1L AS hops",
        "true AS fresh",
    )
    hops = 1
    while True:
        state = materialize(
            candidates.groupBy(*graph_keys, "node").agg(
                F.min("arrival").alias("arrival"),
                F.min("hops").alias("hops"),
                F.expr(
                    "min(arrival) IS DISTINCT FROM min(if(fresh, NULL, arrival)) AS fresh"
                ),
            )
        )
        frontier = state.filter("fresh")
        if frontier.isEmpty():
            return state.drop("fresh")
        hops += 1
        connections = legs.join(frontier, [*graph_keys, "node"]).filter(
            f"departure >= arrival + {change}"
        )
        candidates = state.withColumn("fresh", F.lit(False)).union(
            connections.selectExpr(
                *graph_keys, "target", "next_arrival", f"{hops}L", "true"
            )
        )
