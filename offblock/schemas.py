"""Explicit schemas for all input tables. Production reads never use schema inference."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _field_with_comment(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


FLIGHTS = StructType(
    [
        _field_with_comment("year", BIGINT, "Year of the scheduled day"),
        _field_with_comment("month", BIGINT, "Month of the scheduled day, 1 to 12"),
        _field_with_comment(
            "dayofmonth", BIGINT, "Scheduled day of the month, 1 to 31"
        ),
        _field_with_comment(
            "dayofweek", BIGINT, "Scheduled weekday, 1 (Monday) to 7 (Sunday)"
        ),
        _field_with_comment(
            "deptime", DOUBLE, "When the flight left, as local clock value hhmm"
        ),
        _field_with_comment(
            "crsdeptime", BIGINT, "When it was due to leave, as local clock value hhmm"
        ),
        _field_with_comment(
            "arrtime", DOUBLE, "When the flight arrived, as local clock value hhmm"
        ),
        _field_with_comment(
            "crsarrtime", BIGINT, "When it was due to arrive, as local clock value hhmm"
        ),
        _field_with_comment(
            "uniquecarrier", STRING, "Code of the airline; see carriers.code"
        ),
        _field_with_comment(
            "flightnum", BIGINT, "Number of the service within its airline"
        ),
        _field_with_comment(
            "tailnum", STRING, "Registration of the aircraft; see plane_data.tailnum"
        ),
        _field_with_comment("actualelapsedtime", DOUBLE, "Minutes from gate to gate"),
        _field_with_comment(
            "crselapsedtime", DOUBLE, "Scheduled minutes from gate to gate"
        ),
        _field_with_comment("airtime", DOUBLE, "Minutes in the air"),
        _field_with_comment(
            "arrdelay", DOUBLE, "Minutes late on arrival; negative is early"
        ),
        _field_with_comment(
            "depdelay", DOUBLE, "Minutes late on departure; negative is early"
        ),
        _field_with_comment(
            "origin", STRING, "Airport of departure; see airports.iata"
        ),
        _field_with_comment("dest", STRING, "Airport of arrival; see airports.iata"),
        _field_with_comment("distance", BIGINT, "Miles between the two airports"),
        _field_with_comment("taxiin", DOUBLE, "Minutes from landing to the gate"),
        _field_with_comment("taxiout", DOUBLE, "Minutes from the gate to take-off"),
        _field_with_comment(
            "cancelled", BIGINT, "1 if the flight did not operate, else 0"
        ),
        _field_with_comment(
            "cancellationcode", STRING, "A carrier, B weather, C air system, D security"
        ),
        _field_with_comment(
            "diverted", BIGINT, "1 if the flight landed somewhere else, else 0"
        ),
        _field_with_comment(
            "carrierdelay", DOUBLE, "Minutes of delay put down to the airline"
        ),
        _field_with_comment(
            "weatherdelay", DOUBLE, "Minutes of delay put down to weather"
        ),
        _field_with_comment(
            "nasdelay", DOUBLE, "Minutes of delay put down to the national air system"
        ),
        _field_with_comment(
            "securitydelay", DOUBLE, "Minutes of delay put down to security"
        ),
        _field_with_comment(
            "lateaircraftdelay",
            DOUBLE,
            "Minutes of delay inherited from the leg before",
        ),
    ]
)

FLIGHT_COLUMNS = tuple(FLIGHTS.names)

# Natural key of a flight. The source does not enforce uniqueness.
FLIGHT_KEY = ("year", "month", "dayofmonth", "uniquecarrier", "flightnum", "origin")

# Maps each reported delay cause to the column holding its delay minutes.
DELAY_CAUSES = {
    "carrier": "carrierdelay",
    "weather": "weatherdelay",
    "nas": "nasdelay",
    "security": "securitydelay",
    "late_aircraft": "lateaircraftdelay",
}

FLIGHT_CORRECTIONS = StructType(
    [*struct(correction_id=BIGINT, received_at=TIMESTAMP), *FLIGHTS]
)

AIRPORTS = struct(
    iata=STRING, airport=STRING, city=STRING, country=STRING, lat=DOUBLE, long=DOUBLE
)

CARRIERS = struct(code=STRING, description=STRING)

PLANE_DATA = struct(
    tailnum=STRING,
    type=STRING,
    manufacturer=STRING,
    model=STRING,
    aircraft_type=STRING,
    engine_type=STRING,
)

MANIFESTS = struct(manifest_id=BIGINT, body=STRING)

LANDED_FILES = struct(
    file_id=BIGINT,
    label=STRING,
    persistent_id=STRING,
    landed_at=TIMESTAMP,
    filesize=BIGINT,
    md5=STRING,
    header_line=STRING,
)

BINARY_LINES = struct(line_id=BIGINT, file_id=BIGINT, line=BINARY)

TEXT_LINES = struct(line_id=BIGINT, file_id=BIGINT, line=STRING)
