"""Completeness checks: gaps in flight reporting and the impact of late-arriving corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.analytics.timetable import filter_valid_dates
from offblock.functions.outcomes import all_not_null
from offblock.operators.joins import join_sparse
from offblock.plans.corrections import get_latest_corrections
from offblock.schemas import FLIGHT_COLUMNS, FLIGHT_KEY
from offblock.sources.scratch import materialize


def reporting_gaps(flights: DataFrame, reach: int = 3) -> DataFrame:
    """Find months in which a carrier reported no flights or under half its baseline count.

    The baseline is the mean of the ``reach`` months on either side, bounded by the carrier's first
    and last month. A gap is more likely to be a missing delivery than a grounded fleet.
    """
    carrier_window = Window.partitionBy("uniquecarrier").orderBy("month_no")
    rolling_window = carrier_window.rowsBetween(-reach, reach)
    fill_end_month = F.coalesce(F.lead("month_no").over(carrier_window) - 1, "month_no")
    baseline = F.try_divide(
        F.sum("flights").over(rolling_window) - F.col("flights"),
        F.count("*").over(rolling_window) - 1,
    )
    return (
        filter_valid_dates(flights.filter(all_not_null("uniquecarrier")))
        .groupBy("uniquecarrier", F.expr("int(year * 12 + month - 1) AS month_no"))
        .count()
        .select(
            "uniquecarrier",
            "count",
            F.sequence("month_no", fill_end_month).alias("months"),
        )
        .select(
            "uniquecarrier",
            "count",
            F.posexplode("months").alias("silent_for", "month_no"),
        )
        .withColumn("flights", F.expr("if(silent_for = 0, count, 0)"))
        .withColumn("usual_flights", baseline)
        .filter("2 * flights < usual_flights")
        .selectExpr(
            "uniquecarrier",
            "make_date(int(month_no div 12), month_no % 12 + 1, 1) AS month_start",
            "flights",
            "usual_flights",
        )
    )


def count_column_changes(flights: DataFrame, corrections: DataFrame) -> DataFrame:
    """Count, per column, the matched rows whose value a merge would change, fill or set to null."""
    columns = [name for name in FLIGHT_COLUMNS if name not in FLIGHT_KEY]
    updates = get_latest_corrections(corrections).select(
        *FLIGHT_KEY, F.struct(*columns).alias("new")
    )
    comparisons = ", ".join(
        f"'{name}', {name} <> new.{name}, {name} IS NULL, new.{name} IS NULL"
        for name in columns
    )
    return (
        join_sparse(flights, materialize(updates), FLIGHT_KEY, "inner")
        .selectExpr(f"stack({len(columns)}, {comparisons})")
        .toDF("column_name", "differs", "was_null", "is_null")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("replaced_rows"),
            F.count_if("differs").alias("changed"),
            F.expr("count_if(was_null AND NOT is_null) AS filled"),
            F.expr("count_if(is_null AND NOT was_null) AS cleared"),
        )
    )
