"""Ingest delivered CSV files into the typed lake, quarantining invalid lines."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.schemas import BIGINT, STRING, struct
from offblock.session import create_small_df
from offblock.sources import csv_lines
from offblock.sources.feeds import (
    DIMENSION_FEEDS,
    FLIGHT_FEED,
    YEARS,
    Feed,
    label_to_year,
    year_to_label,
)
from offblock.sources.lake import Lake
from offblock.sources.landing import LANDED, Delivery, LandingZone

log = logging.getLogger(__name__)


def resolve_years(landing: LandingZone, years: Iterable[int]) -> list[Delivery]:
    """Resolve each year's delivery. Missing years are logged and do not block the others."""
    deliveries = landing.resolve([year_to_label(year) for year in years])
    for delivery in deliveries:
        if delivery.status != LANDED:
            log.warning("%s is skipped: %s", delivery.label, delivery.status)
    return deliveries


def ingest_years(
    lake: Lake,
    landing: LandingZone,
    years: Iterable[int] = YEARS,
    *,
    strict: bool = False,
) -> list[Delivery]:
    """Load each year's current file and return all resolved deliveries, landed or not."""
    deliveries = resolve_years(landing, years)
    load_deliveries(
        lake, landing, [d for d in deliveries if d.status == LANDED], strict=strict
    )
    return deliveries


def load_deliveries(
    lake: Lake,
    landing: LandingZone,
    deliveries: Sequence[Delivery],
    *,
    strict: bool = False,
) -> None:
    """Overwrite the years covered by these deliveries in a single job.

    If ``strict``, an invalid line fails the job and leaves the typed lake unchanged.
    """
    if deliveries:
        parsed = _parse_deliveries(lake, landing, FLIGHT_FEED, deliveries, strict)
        file_year = F.substring_index("label", ".", 1).cast("bigint")
        years = [label_to_year(delivery.label) for delivery in deliveries]
        lake.replace_years(years, parsed.withColumn("file_year", file_year))
        _record_ingested_files(lake, FLIGHT_FEED, deliveries)


def ingest_dimension(
    lake: Lake,
    landing: LandingZone,
    label: str,
    *,
    feed: Feed | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite a dimension from its current file, if one has landed, and return its rows."""
    feed = feed or DIMENSION_FEEDS[label]
    (delivery,) = landing.resolve([label])
    if delivery.status == LANDED:
        lake.replace(feed, _parse_deliveries(lake, landing, feed, [delivery], strict))
        _record_ingested_files(lake, feed, [delivery])
    else:
        log.warning("%s is skipped: %s", label, delivery.status)
    return lake.accepted(feed)


def undeclared_columns_report(lake: Lake) -> DataFrame:
    """List undeclared columns in ingested files, including files with no data rows."""
    rows = [
        (label, *column)
        for feed in (FLIGHT_FEED, *DIMENSION_FEEDS.values())
        for label, metadata in lake.files(feed).items()
        for column in metadata["undeclared"]
    ]
    return create_small_df(
        lake.spark, rows, struct(label=STRING, column_no=BIGINT, column_name=STRING)
    )


def parse_lines(
    lines: DataFrame, feed: Feed, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Parse a landing zone's ``raw_lines`` into typed columns using each delivery's header."""
    for delivery in deliveries:
        if undeclared := csv_lines.undeclared_columns(delivery.header_line, feed):
            log.warning(
                "%s has undeclared columns, kept as text: %s",
                delivery.label,
                undeclared,
            )
    file_headers = create_small_df(
        lines.sparkSession,
        [(d.label, d.file_id, d.header_line) for d in deliveries],
        struct(label=STRING, file_id=BIGINT, header_line=STRING),
    )
    return csv_lines.parse(lines, file_headers, feed, on=["label"])


def _record_ingested_files(
    lake: Lake, feed: Feed, deliveries: Sequence[Delivery]
) -> None:
    file_metadata = {
        delivery.label: {
            "file_id": delivery.file_id,
            "undeclared": csv_lines.undeclared_columns(delivery.header_line, feed),
        }
        for delivery in deliveries
    }
    lake.note_files(feed, file_metadata)


def _parse_deliveries(
    lake: Lake,
    landing: LandingZone,
    feed: Feed,
    deliveries: Sequence[Delivery],
    strict: bool,
) -> DataFrame:
    lines = landing.raw_lines(feed, deliveries, lake.raw_folder(feed))
    parsed = parse_lines(lines.filter("line <> ''"), feed, deliveries)
    if not strict:
        return parsed
    error_expr = F.raise_error(
        F.concat_ws(": ", "label", "reject_reason", "line")
    ).cast("string")
    return parsed.withColumn(
        "reject_reason", F.when(F.isnotnull("reject_reason"), error_expr)
    )
