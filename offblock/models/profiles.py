"""Cluster airports by their time-of-day and seasonal departure delay rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.outcomes import has_departed, is_late, all_not_null, rate_where
from offblock.operators.kmeans import refine_clusters
from offblock.operators.windows import number_rows

# Maps each profile rate column to the SQL predicate that selects its departures.
PROFILE_CONDITIONS = {
    "morning_rate": "crsdeptime < 1200",
    "later_rate": "crsdeptime >= 1200",
    "winter_rate": "month IN (12, 1, 2)",
    "summer_rate": "month IN (6, 7, 8)",
}


def build_airport_profiles(flights: DataFrame, min_departures: int = 10) -> DataFrame:
    """Compute departure delay rates for origins with at least ``min_departures`` per condition."""
    min_count = F.least(
        *(F.count_if(F.expr(condition)) for condition in PROFILE_CONDITIONS.values())
    )
    rates = [
        rate_where(is_late("depdelay"), F.expr(condition)).alias(name)
        for name, condition in PROFILE_CONDITIONS.items()
    ]
    return (
        flights.filter(has_departed() & all_not_null("origin"))
        .groupBy("origin")
        .agg(*rates, min_count.alias("scarcest"))
        .filter(F.col("scarcest") >= min_departures)
        .drop("scarcest")
    )


def cluster_airports(flights: DataFrame, kinds: int = 4) -> DataFrame:
    """Run k-means on the profiles, initialised with equal-sized groups ordered by ``later_rate``."""
    ranked, num_airports = number_rows(
        build_airport_profiles(flights), ["later_rate", "origin"], "place"
    )
    cluster_size, remainder = divmod(num_airports, kinds)
    boundaries = [
        cluster_id * cluster_size + min(cluster_id, remainder)
        for cluster_id in range(1, kinds)
    ]
    initial_cluster = sum(
        ((F.col("place") >= boundary).cast("bigint") for boundary in boundaries),
        F.lit(0),
    )
    points = ranked.withColumns(
        {"features": F.array(*PROFILE_CONDITIONS), "cluster": initial_cluster}
    )
    return refine_clusters(points, kinds).selectExpr(
        "origin", *PROFILE_CONDITIONS, "cluster AS cluster_id"
    )
