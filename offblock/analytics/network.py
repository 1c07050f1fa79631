"""Route network analysis: airport centrality, shortest paths and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.outcomes import is_completed, all_not_null
from offblock.operators.graphs import connected_components, hop_counts
from offblock.operators.joins import join_lookup
from offblock.operators.pagerank import pagerank
from offblock.sources.scratch import checkpoint


def _build_route_edges(flights: DataFrame) -> DataFrame:
    completed = flights.filter(is_completed()).filter("origin <> dest")
    return completed.withColumnsRenamed({"origin": "source", "dest": "target"})


def airport_centrality(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by flight count."""
    routes = checkpoint(
        _build_route_edges(flights)
        .groupBy("source", "target")
        .agg(F.expr("count(*) weight"))
    )
    traffic = (
        routes.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, got)"
        )
        .groupBy("node")
        .agg(F.sum("sent").alias("departures"), F.sum("got").alias("arrivals"))
    )
    return traffic.join(pagerank(routes, damping), "node").withColumnRenamed(
        "node", "airport"
    )


def fewest_legs(flights: DataFrame) -> DataFrame:
    """Return the leg count and carrier of the shortest single-carrier path per airport pair."""
    shortest_paths = hop_counts(
        _build_route_edges(flights).filter(all_not_null("uniquecarrier")),
        ["uniquecarrier"],
    )
    return (
        shortest_paths.groupBy(
            F.col("source").alias("origin"), F.col("target").alias("dest")
        )
        .agg(
            F.min(F.struct("hops", "uniquecarrier")).alias("best"),
            F.count("*").alias("carriers"),
        )
        .selectExpr(
            "origin",
            "dest",
            "best.hops AS min_legs",
            "best.uniquecarrier AS best_carrier",
            "carriers AS carrier_count",
        )
    )


def carrier_components(flights: DataFrame) -> DataFrame:
    """Find the connected components of the route graph for each carrier and year."""
    graph_keys = ["uniquecarrier", "year"]
    members = connected_components(
        _build_route_edges(flights).filter(all_not_null(*graph_keys)), graph_keys
    )
    component_keys = [*graph_keys, "component"]
    with_sizes = join_lookup(
        members, members.groupBy(component_keys).count(), component_keys, "inner"
    )
    return with_sizes.selectExpr(
        *graph_keys, "node AS airport", "component", "count AS component_size"
    )
