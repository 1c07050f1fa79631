"""Definitions of the four source feeds: their labels, file formats and data lake folders."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from offblock import schemas

YEARS = range(1987, 2009)

YEARLY_SUFFIX = ".csv.bz2"


@dataclass(frozen=True)
class Feed:
    """Schema, format and storage settings for a CSV feed.

    ``verbatim`` lists string columns where only an empty field is null. Use it for tables in
    which a null token such as NA is a valid code.
    """

    table: str
    schema: StructType
    folder: str
    lines_table: str
    encoding: str = "UTF-8"
    compression: str = "none"
    quoted: bool = True
    verbatim: tuple[str, ...] = ()

    def declaring(self, columns: Collection[str]) -> "Feed":
        """Return a copy with the schema limited to ``columns``. Other columns are kept as text."""
        fields = [field for field in self.schema if field.name in columns]
        return replace(self, schema=StructType(fields))


FLIGHT_FEED = Feed(
    "flights",
    schemas.FLIGHTS,
    "flights_data",
    "flight_lines",
    encoding="ISO-8859-1",
    compression="bzip2",
    quoted=False,
)

# Dimension feeds, each keyed by the label of its single source file.
DIMENSION_FEEDS = {
    "airports.csv": Feed(
        "airports", schemas.AIRPORTS, "supporting_data/airports", "airport_lines"
    ),
    "carriers.csv": Feed(
        "carriers", schemas.CARRIERS, "supporting_data/carriers", "carrier_lines"
    ),
    "plane-data.csv": Feed(
        "plane_data", schemas.PLANE_DATA, "supporting_data/plane-data", "plane_lines"
    ),
}


def get_feed(label: str) -> Feed:
    return DIMENSION_FEEDS.get(label, FLIGHT_FEED)


def year_to_label(year: int) -> str:
    """Return the source file label for a year of flights."""
    return f"{year}{YEARLY_SUFFIX}"


def label_to_year(label: str) -> int:
    """Parse the year from a label produced by ``year_to_label``."""
    return int(label.removesuffix(YEARLY_SUFFIX))
