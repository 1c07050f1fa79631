"""The staging layer, which adds a date and readable status labels to each flight."""

from pyspark.sql import DataFrame

from offblock.functions.dates import FLIGHT_DATE_SQL
from offblock.functions.labels import CANCELLATION_REASONS, FLAG_LABELS, label_sql
from offblock.schemas import FLIGHT_COLUMNS, FLIGHTS
from offblock.sources.catalog import DATABASE
from offblock.sources.warehouse import Warehouse

STAGING_VIEW = "staged_flights"
IMPOSSIBLE_DATES_VIEW = "flights_with_impossible_dates"

# Maximum number of flights processed in a test run.
TEST_RUN_FLIGHTS = 100

SOURCE_DESCRIPTIONS = {field.name: field.metadata["comment"] for field in FLIGHTS}

DESCRIPTIONS = SOURCE_DESCRIPTIONS | {
    "date": "The scheduled day; null if it is incomplete or not in the calendar",
    "diversion_status": "Whether the flight was diverted: Yes, No or Unknown",
    "cancellation_status": "Whether the flight was cancelled: Yes, No or Unknown",
    "cancellation_code_description": "Carrier, Weather, NAS, Security or Unknown",
}

_IS_IMPOSSIBLE_DATE_SQL = f"""
    year IS NOT NULL AND month IS NOT NULL AND dayofmonth IS NOT NULL
    AND ({FLIGHT_DATE_SQL}) IS NULL
"""
_RAISE_DATE_ERROR_SQL = (
    "raise_error(format_string('impossible date %d-%d-%d', year, month, dayofmonth))"
)


def _staged_columns(strict: bool) -> list[str]:
    date_sql = (
        f"if({_IS_IMPOSSIBLE_DATE_SQL}, {_RAISE_DATE_ERROR_SQL}, {FLIGHT_DATE_SQL})"
        if strict
        else FLIGHT_DATE_SQL
    )
    return [
        *FLIGHT_COLUMNS,
        f"{date_sql} AS date",
        f"{label_sql('diverted', FLAG_LABELS)} AS diversion_status",
        f"{label_sql('cancelled', FLAG_LABELS)} AS cancellation_status",
        f"{label_sql('cancellationcode', CANCELLATION_REASONS)} AS cancellation_code_description",
    ]


def stage_flights(flights: DataFrame, *, strict: bool = False) -> DataFrame:
    """Select the 29 flight columns and four derived ones. If ``strict``, fail on invalid dates."""
    return flights.selectExpr(*_staged_columns(strict))


def publish_staging_view(
    warehouse: Warehouse, *, test_run: bool = False, strict: bool = False
) -> DataFrame:
    """Publish the ``stage_flights`` projection as a view with column comments and return it.

    A second view lists the flights that would fail a strict build: those whose year, month and day
    are all present but do not form a valid date.
    """
    flights_table = f"{DATABASE}.flights"
    query = f"SELECT {', '.join(_staged_columns(strict))} FROM {flights_table}"
    if test_run:
        query += f" LIMIT {TEST_RUN_FLIGHTS}"
    warehouse.define_view(STAGING_VIEW, query, DESCRIPTIONS)
    invalid_dates_query = f"SELECT {', '.join(FLIGHT_COLUMNS)} FROM {flights_table} WHERE {_IS_IMPOSSIBLE_DATE_SQL}"
    warehouse.define_view(
        IMPOSSIBLE_DATES_VIEW, invalid_dates_query, SOURCE_DESCRIPTIONS
    )
    return warehouse.table(STAGING_VIEW)
