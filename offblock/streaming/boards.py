"""Stateful streams that maintain one current row per airport-day, aircraft or corrected flight.

Each aggregation is commutative and associative, so results do not depend on batch size, arrival
order or restarts. With partial aggregation, a hot key sends only one row per task to the state
store. There is no watermark because late data is always accepted. After each micro-batch, the
changed keys are upserted into a ``ChangeLog``, which appends them.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from offblock.analytics.timetable import filter_valid_dates, filter_known_departures
from offblock.functions.dates import as_timestamp
from offblock.functions.outcomes import (
    is_cancelled,
    is_completed,
    has_known_aircraft,
    is_late,
    is_operated,
    all_not_null,
)
from offblock.plans.corrections import has_complete_key, latest_version
from offblock.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FLIGHT_CORRECTIONS,
    FLIGHT_KEY,
    STRING,
    TIMESTAMP,
    struct,
)
from offblock.session import register_pickle_by_value
from offblock.sources.change_log import ChangeLog
from offblock.sources.tables import Table
from offblock.sources.warehouse import Warehouse

register_pickle_by_value(__name__)

DEPARTURE_BOARD = Table(
    "departure_board",
    struct(
        origin=STRING,
        date=DATE,
        flights=BIGINT,
        cancelled_flights=BIGINT,
        late_departures=BIGINT,
        avg_dep_delay=DOUBLE,
        max_dep_delay=DOUBLE,
    ),
)

AIRCRAFT_STATE = Table(
    "aircraft_state",
    struct(
        tailnum=STRING,
        legs=BIGINT,
        total_miles=BIGINT,
        first_departure=TIMESTAMP,
        last_departure=TIMESTAMP,
        last_airport=STRING,
        last_arr_delay=DOUBLE,
    ),
)

LATEST_CORRECTIONS = Table(
    "latest_corrections",
    StructType([*FLIGHT_CORRECTIONS, *struct(version_count=BIGINT)]),
)

# Warehouse directory where streamed corrections with an incomplete key are quarantined as Parquet.
INCOMPLETE_CORRECTIONS = "incomplete_corrections"


def _upsert_writer(
    changes: DataFrame, warehouse: Warehouse, table: Table, key_columns: Sequence[str]
) -> DataStreamWriter:
    log = ChangeLog(warehouse, table, key_columns)
    return changes.writeStream.outputMode("update").foreachBatch(
        lambda df, _: log.upsert(df)
    )


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["correction_id"], return_index=True)[1])


def track_departures(
    flights: DataFrame, warehouse: Warehouse
) -> list[DataStreamWriter]:
    """Maintain daily departure, cancellation and delay metrics for each origin airport."""
    delay = F.when(is_operated(), F.col("depdelay"))
    daily_metrics = (
        filter_valid_dates(flights.filter(all_not_null("origin")))
        .groupBy("origin", "date")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_cancelled()).alias("cancelled_flights"),
            F.count_if(is_operated() & is_late("depdelay")).alias("late_departures"),
            F.avg(delay).alias("avg_dep_delay"),
            F.max(delay).alias("max_dep_delay"),
        )
    )
    return [
        _upsert_writer(daily_metrics, warehouse, DEPARTURE_BOARD, ["origin", "date"])
    ]


def track_aircraft(flights: DataFrame, warehouse: Warehouse) -> list[DataStreamWriter]:
    """Maintain each aircraft's running totals and the destination of its latest scheduled leg."""
    latest_first = "struct(-departure, dest, arrdelay IS NULL, -arrdelay, arrdelay)"
    state = (
        filter_known_departures(
            flights.filter(is_completed() & has_known_aircraft() & all_not_null("dest"))
        )
        .groupBy("tailnum")
        .agg(
            F.count("*").alias("legs"),
            F.sum(F.zeroifnull("distance")).alias("total_miles"),
            as_timestamp(F.min("departure")).alias("first_departure"),
            as_timestamp(F.max("departure")).alias("last_departure"),
            F.expr(f"min({latest_first}).dest AS last_airport"),
            F.expr(f"min({latest_first}).arrdelay AS last_arr_delay"),
        )
    )
    return [_upsert_writer(state, warehouse, AIRCRAFT_STATE, ["tailnum"])]


def track_corrections(
    corrections: DataFrame, warehouse: Warehouse
) -> list[DataStreamWriter]:
    """Maintain the latest correction per flight and quarantine those with an incomplete key.

    Redelivered messages are deduplicated with one state entry per id, so per-flight state stays
    bounded. A stateless map-side deduplication runs first to avoid sending every copy to one task.
    """
    latest = (
        corrections.filter(has_complete_key())
        .mapInArrow(_deduplicate_within_batches, corrections.schema)
        .dropDuplicates(["correction_id"])
        .groupBy(*FLIGHT_KEY)
        .agg(latest_version().alias("latest"), F.count("*").alias("version_count"))
        .select(*FLIGHT_KEY, "latest.*", "version_count")
    )
    quarantine_writer = corrections.filter(~has_complete_key()).writeStream.format(
        "parquet"
    )
    return [
        _upsert_writer(latest, warehouse, LATEST_CORRECTIONS, FLIGHT_KEY),
        quarantine_writer.option("path", warehouse.folder(INCOMPLETE_CORRECTIONS)),
    ]
