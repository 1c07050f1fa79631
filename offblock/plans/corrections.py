"""Upsert late-arriving and corrected flight reports into previously loaded flights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.outcomes import all_not_null
from offblock.operators.joins import join_sparse
from offblock.schemas import (
    BIGINT,
    FLIGHT_CORRECTIONS,
    FLIGHT_KEY,
    STRING,
    TIMESTAMP,
    struct,
)
from offblock.sources.scratch import materialize
from offblock.sources.tables import Table
from offblock.sources.warehouse import Warehouse

# Each corrected row stores its correction's version so that an older correction can never
# overwrite it. These metadata columns are null in rows that have not been corrected.
CORRECTION_COLUMNS = struct(
    correction_id=BIGINT, received_at=TIMESTAMP, change_kind=STRING
)

QUARANTINE = Table("flight_corrections_quarantine", FLIGHT_CORRECTIONS)

_NON_KEY_COLUMNS = [name for name in FLIGHT_CORRECTIONS.names if name not in FLIGHT_KEY]


def has_complete_key() -> Column:
    """Return a predicate that is true when every flight key column is non-null."""
    return all_not_null(*FLIGHT_KEY)


def _version() -> Column:
    return F.struct("received_at", "correction_id")


def latest_version() -> Column:
    """Aggregate to the non-key columns of the last correction received; highest ID breaks ties."""
    return F.max_by(F.struct(*_NON_KEY_COLUMNS), _version())


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each flight."""
    return (
        corrections.filter(has_complete_key())
        .groupBy(*FLIGHT_KEY)
        .agg(latest_version().alias("latest"))
        .select(*FLIGHT_KEY, "latest.*")
    )


def apply_winners(flights: DataFrame, winning: DataFrame) -> DataFrame:
    """Upsert the ``winning`` corrections into ``flights``, which may already be corrected.

    A correction replaces all rows with its key, unless the stored version is at least as recent.
    Grouping uses only the key columns; unchanged flights pass through a single anti join.
    """
    missing_fields = [
        field for field in CORRECTION_COLUMNS if field.name not in flights.columns
    ]
    flights = flights.withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in missing_fields}
    )
    stored_versions = (
        join_sparse(flights, winning.select(*FLIGHT_KEY), FLIGHT_KEY, "left_semi")
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.max(_version()).alias("stored_version"),
            F.bool_or(F.expr("change_kind IS DISTINCT FROM 'inserted'")).alias(
                "was_loaded"
            ),
        )
    )
    upserts = materialize(
        winning.join(stored_versions, list(FLIGHT_KEY), "left")
        .filter(
            F.col("stored_version").isNull() | (F.col("stored_version") < _version())
        )
        .withColumn(
            "change_kind", F.when(F.col("was_loaded"), "updated").otherwise("inserted")
        )
        .drop("stored_version", "was_loaded")
    )
    unchanged = join_sparse(
        flights, upserts.select(*FLIGHT_KEY), FLIGHT_KEY, "left_anti"
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def merge_corrections(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Merge a batch into the flights table, rewriting only the affected partitions.

    The merge is idempotent and independent of batch order. Corrections with an incomplete key
    are quarantined. Returns the batch's latest correction for each flight.
    """
    if not set(warehouse.require("flights").partition_by) <= set(FLIGHT_KEY):
        raise ValueError(
            "a correction must not be able to move a flight to another partition"
        )
    table = warehouse.add_columns("flights", CORRECTION_COLUMNS)

    incomplete = corrections.filter(~has_complete_key()).distinct()
    warehouse.add_new(QUARANTINE, incomplete, ["correction_id"])

    latest = materialize(get_latest_corrections(corrections))
    partitions = table.partitions_of(latest)
    affected_flights = warehouse.read(table).filter(table.within(partitions))
    warehouse.rewrite_partitions(
        table, apply_winners(affected_flights, latest), partitions
    )
    return latest
