"""Checks on flight records: column profiles, validation rules, duplicate keys and distances."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from offblock.analytics.airports import get_airport_positions
from offblock.functions.dates import flight_date, is_valid_clock, iso_weekday
from offblock.functions.geo import great_circle_miles
from offblock.functions.labels import CANCELLATION_REASONS, UNKNOWN, flag_label
from offblock.functions.outcomes import is_late, is_operated, all_not_null, top_by
from offblock.schemas import (
    BIGINT,
    DELAY_CAUSES,
    DOUBLE,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHTS,
    STRING,
    struct,
)
from offblock.sources.tables import Table
from offblock.sources.warehouse import Warehouse

CLEAN = Table("flights_clean", FLIGHTS)
QUARANTINE = Table(
    "flights_quarantine", StructType([*FLIGHTS, *struct(broken_rules=STRING)])
)


def column_profile(flights: DataFrame) -> DataFrame:
    """Compute the row count, null count, exact distinct count and range per column and year.

    Columns of the same type are unpivoted and their value counts pre-aggregated before the shuffle.
    Each type gets a separate scan of only its columns, so values are compared without casting.
    """

    def count_values(data_type: DataType) -> DataFrame:
        columns = [
            f.name for f in FLIGHTS if f.dataType == data_type and f.name != "year"
        ]
        numeric_sql = "double(NULL)" if data_type == STRING else "double(value)"
        return (
            flights.unpivot("year", columns, "column_name", "value")
            .groupBy("year", "column_name", "value")
            .agg(F.count("*").alias("rows"))
            .selectExpr(
                "* EXCEPT (value)",
                "value IS NULL AS missing",
                f"{numeric_sql} AS number",
            )
        )

    return (
        reduce(DataFrame.union, map(count_values, (BIGINT, DOUBLE, STRING)))
        .groupBy("year", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.expr("sum(if(missing, rows, 0)) AS null_count"),
            F.expr("count_if(NOT missing) AS distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to its violation predicate. A null result is not a violation."""
    time_columns = ("deptime", "crsdeptime", "arrtime", "crsarrtime")
    is_known_code = F.col("cancellationcode").isin(list(CANCELLATION_REASONS))
    return {
        "date": flight_date().isNull(),
        "weekday": F.col("dayofweek") != iso_weekday(flight_date()),
        "clock": ~F.least(*map(is_valid_clock, time_columns)),
        "flag": (flag_label("cancelled") == UNKNOWN)
        | (flag_label("diverted") == UNKNOWN),
        "code": ~is_known_code | (is_known_code & is_operated()),
        "duration": F.least("actualelapsedtime", "crselapsedtime", "airtime") <= 0,
        "elapsed": F.expr("actualelapsedtime <> taxiout + airtime + taxiin"),
        "causes": is_late("arrdelay")
        & F.expr(f"arrdelay <> {' + '.join(DELAY_CAUSES.values())}"),
    }


def with_broken_rules(flights: DataFrame) -> DataFrame:
    """Add ``broken_rules``: a comma-separated list of the rules a row violates, or '' if none."""
    violations = [
        F.when(is_violated, name) for name, is_violated in _validation_rules().items()
    ]
    return flights.withColumn("broken_rules", F.concat_ws(",", *violations))


def screen(warehouse: Warehouse, flights: DataFrame) -> None:
    """Validate flights and split them between the clean and quarantine tables, overwriting both."""
    validated = with_broken_rules(flights)
    warehouse.replace_pair(
        CLEAN, QUARANTINE, validated, fails=F.col("broken_rules") != ""
    )


def repeated_keys(flights: DataFrame) -> DataFrame:
    """Find duplicate flight keys and classify them as exact duplicates or conflicting versions."""
    return (
        flights.filter(all_not_null(*FLIGHT_KEY))
        .groupBy(*FLIGHT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.expr("if(count(*) = 1, 'copies', 'conflict') AS kind"),
            F.min("arrdelay").alias("min_arrdelay"),
            F.max("arrdelay").alias("max_arrdelay"),
        )
        .filter("row_count > 1")
    )


def distance_check(
    flights: DataFrame, airports: DataFrame, tolerance: float = 25
) -> DataFrame:
    """Count flights per route deviating from great-circle distance by over ``tolerance`` miles."""
    positions = get_airport_positions(airports)
    exceeds_tolerance = F.abs(F.col("distance") - F.col("miles")) > tolerance
    mismatch_count = F.when(exceeds_tolerance, F.col("reports")).when(
        all_not_null("miles"), 0
    )
    return (
        flights.filter(all_not_null("origin", "dest"))
        .groupBy("origin", "dest", "distance")
        .agg(F.count("*").alias("reports"))
        .join(positions.toDF("origin", "start"), "origin", "left")
        .join(positions.toDF("dest", "end"), "dest", "left")
        .withColumn("miles", great_circle_miles(F.col("start"), F.col("end")))
        .groupBy("origin", "dest")
        .agg(
            F.sum("reports").alias("flights"),
            top_by("distance", "reports").alias("usual_distance"),
            F.max("miles").alias("great_circle_miles"),
            F.sum(mismatch_count).alias("off_flights"),
        )
    )
