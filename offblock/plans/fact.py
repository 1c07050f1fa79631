"""Build the fact table: flights enriched with airport, carrier and aircraft attributes.

The table is partitioned by month and clustered by origin.
"""

import datetime
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.functions.dates import IS_VALID_DATE_SQL, date_literal, month_start
from offblock.operators.joins import fits_broadcast, join_lookup
from offblock.operators.narrowing import with_packed_numerics
from offblock.plans.staging import TEST_RUN_FLIGHTS, publish_staging_view, stage_flights
from offblock.schemas import BIGINT, DATE, DOUBLE, STRING, struct
from offblock.session import create_small_df
from offblock.sources.dataset import Dataset
from offblock.sources.scratch import materialize
from offblock.sources.tables import ClusteredRows, Partition, Table
from offblock.sources.warehouse import Warehouse

# The published columns, in the order that dashboards rely on.
FACT_SCHEMA = struct(
    date=DATE,
    deptime_filled=DOUBLE,
    crsdeptime=BIGINT,
    arrtime_filled=DOUBLE,
    crsarrtime=BIGINT,
    uniquecarrier=STRING,
    carrier_description=STRING,
    flightnum=BIGINT,
    tailnum=STRING,
    plane_type=STRING,
    plane_manufacturer=STRING,
    plane_engine_type=STRING,
    plane_aircraft_type=STRING,
    actualelapsedtime=DOUBLE,
    crselapsedtime=DOUBLE,
    airtime=DOUBLE,
    arrdelay_filled=DOUBLE,
    depdelay_filled=DOUBLE,
    distance=BIGINT,
    origin=STRING,
    origin_airport_name=STRING,
    origin_airport_latitude=DOUBLE,
    origin_airport_longitude=DOUBLE,
    origin_airport_city=STRING,
    dest=STRING,
    dest_airport_name=STRING,
    dest_airport_longitude=DOUBLE,
    dest_airport_latitude=DOUBLE,
    dest_airport_city=STRING,
    diversion_status=STRING,
    diverted=BIGINT,
    cancellation_status=STRING,
    cancelled=BIGINT,
    cancellation_code_description=STRING,
    carrierdelay=DOUBLE,
    weatherdelay=DOUBLE,
    nasdelay=DOUBLE,
    securitydelay=DOUBLE,
    lateaircraftdelay=DOUBLE,
)

FACT = Table(
    "flight_facts",
    StructType([*FACT_SCHEMA, *struct(month_start=DATE)]),
    partition_by=("month_start",),
    cluster_by=("origin_airport_city", "origin"),
)

# Defaults for nulls: -1 is a sentinel that is never a valid time, and unknown delays count as zero.
FILL_VALUES = {"deptime": -1.0, "arrtime": -1.0, "arrdelay": 0.0, "depdelay": 0.0}


@dataclass(frozen=True)
class DimensionRole:
    """A foreign key relationship from flights to a dimension table."""

    name: str
    flight_key: str
    table: str
    table_key: str
    details: dict[str, str]

    def lookup(self, dimension: DataFrame) -> DataFrame:
        """Select the dimension's join key and attributes, renamed to match the fact table."""
        column_mapping = {self.table_key: self.flight_key} | self.details
        return dimension.select(*column_mapping).toDF(*column_mapping.values())

    def repeated_keys(self, dimension: DataFrame) -> DataFrame:
        """Return the duplicate keys that cause join fan-out, with their ``matches`` counts.

        The result is much smaller than the full key set.
        """
        key_counts = (
            dimension.dropna(subset=self.table_key).groupBy(self.table_key).count()
        )
        duplicate_keys = key_counts.filter("count > 1").toDF(self.flight_key, "matches")
        return (
            duplicate_keys
            if fits_broadcast(duplicate_keys)
            else materialize(duplicate_keys)
        )


def _airport_role(role_name: str) -> DimensionRole:
    suffixes = {
        "airport": "name",
        "lat": "latitude",
        "long": "longitude",
        "city": "city",
    }
    aliases = {
        column: f"{role_name}_airport_{suffix}" for column, suffix in suffixes.items()
    }
    return DimensionRole(role_name, role_name, "airports", "iata", aliases)


ORIGIN = _airport_role("origin")
DEST = _airport_role("dest")
CARRIER = DimensionRole(
    "carrier",
    "uniquecarrier",
    "carriers",
    "code",
    {"description": "carrier_description"},
)
PLANE = DimensionRole(
    "plane",
    "tailnum",
    "plane_data",
    "tailnum",
    {
        name: f"plane_{name}"
        for name in ("type", "manufacturer", "engine_type", "aircraft_type")
    },
)

# Join aircraft first. It is the only dimension that grows with flight volume, so if it is too
# large to broadcast, the shuffle happens while the flight rows are still narrow.
ROLES = (PLANE, CARRIER, ORIGIN, DEST)

TableReader = Callable[[str], DataFrame]

# Month start dates. None represents flights without a valid date.
Months = Collection[datetime.date | None]

# Mutually exclusive predicates that together cover every flight without a valid date.
_INVALID_DATE_PREDICATES = [
    "year IS NULL OR year < 1 OR year > 9999 OR month IS NULL OR month < 1 OR month > 12",
    *(
        f"""year >= 1 AND year <= 9999 AND month IN ({months})
        AND (dayofmonth IS NULL OR dayofmonth < 1 OR dayofmonth > {days})"""
        for months, days in (
            ("1, 3, 5, 7, 8, 10, 12", 31),
            ("4, 6, 9, 11", 30),
            ("2", 28),
        )
    ),
]

# The same conditions as a single predicate. If it were any longer, the JVM would not compile the
# code generated for the scan.
_INVALID_DATE_SQL = f"""
    {_INVALID_DATE_PREDICATES[0]} OR dayofmonth IS NULL OR dayofmonth < 1 OR dayofmonth > 31
    OR month IN (4, 6, 9, 11) AND dayofmonth > 30 OR month = 2 AND dayofmonth > 28
"""


def fact_rows(
    staged: DataFrame,
    read_table: TableReader,
    roles: Sequence[DimensionRole] = ROLES,
    distribute: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build the 39 fact columns and ``month_start``, loading dimensions with ``read_table``.

    Each role is a left join: unmatched flights are kept, and duplicate keys cause fan-out.
    Attributes of roles not in ``roles`` are omitted. If given, ``distribute`` repartitions rows
    by month, origin and origin city before the remaining attributes are joined.
    """
    lookups = {role.flight_key: role.lookup(read_table(role.table)) for role in roles}
    if distribute:
        enriched = _join_dimensions_after_shuffle(staged, lookups, distribute)
    else:
        enriched = _join_dimensions(staged, lookups, staged)
    excluded = {
        name for role in ROLES if role not in roles for name in role.details.values()
    }
    filled = {
        f"{name}_filled": F.coalesce(name, F.lit(fill))
        for name, fill in FILL_VALUES.items()
    }
    return enriched.withColumns(filled | {"month_start": month_start()}).selectExpr(
        *(name for name in FACT.schema.names if name not in excluded)
    )


def _join_dimensions(
    df: DataFrame, lookups: dict[str, DataFrame], staged: DataFrame
) -> DataFrame:
    for join_key, lookup in lookups.items():
        df = join_lookup(df, lookup, [join_key], weigh=staged)
    return df


def _join_dimensions_after_shuffle(
    staged: DataFrame,
    lookups: dict[str, DataFrame],
    distribute: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Repartition flights with ``distribute``, deferring broadcast joins until after the shuffle.

    Origin city is part of the shuffle key, so a flight is shuffled once per distinct city listed
    for its origin, and is then joined to the airport rows for that origin and city.
    """
    broadcast_lookups = {
        key: lookup for key, lookup in lookups.items() if fits_broadcast(lookup)
    }
    large_lookups = {
        key: lookup for key, lookup in lookups.items() if key not in broadcast_lookups
    }
    origin_lookup = broadcast_lookups.pop("origin", None)
    city_column = ORIGIN.details["city"]

    def join_and_repartition(flights: DataFrame) -> DataFrame:
        flights = _join_dimensions(flights, large_lookups, staged)
        if origin_lookup is not None:
            cities = origin_lookup.select("origin", city_column).distinct()
            flights = flights.join(F.broadcast(cities), "origin", "left")
        return distribute(flights.withColumn("month_start", month_start())).drop(
            "month_start"
        )

    columns = [
        name
        for name in staged.columns
        if name in FACT_SCHEMA.names or name in FILL_VALUES
    ]
    shuffled = with_packed_numerics(staged.select(*columns), join_and_repartition)
    if origin_lookup is not None:
        airports = origin_lookup.withColumnsRenamed(
            {"origin": "_code", city_column: "_city"}
        )
        join_condition = F.expr(f"origin = _code AND {city_column} <=> _city")
        shuffled = shuffled.join(F.broadcast(airports), join_condition, "left")
    return _join_dimensions(shuffled, broadcast_lookups, staged)


def estimate_fact_counts(
    staged: DataFrame, read_table: TableReader, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the fact row count per month and origin without building the rows.

    Counts are also grouped by the ``by`` columns, so their values are found in the same pass.
    """
    extra_keys = [name for name in by if name.lower() != "origin"]
    counts = staged.groupBy(
        month_start().alias("month_start"), "origin", *extra_keys
    ).count()
    return counts.join(ORIGIN.lookup(read_table(ORIGIN.table)), "origin", "left")


def build_clustered_fact(
    staged: DataFrame, read_table: TableReader, sizes: DataFrame
) -> DataFrame:
    """Build fact rows in the ``FACT.arrange`` layout without shuffling broadcastable attributes."""
    distribute = partial(FACT.distribute, sizes=sizes)
    return FACT.in_file_order(fact_rows(staged, read_table, distribute=distribute))


def build_fact_from_inputs(
    dataset: Dataset, roles: Sequence[DimensionRole] = ROLES
) -> DataFrame:
    """Build fact rows directly from the input tables, for ad hoc analysis."""
    return fact_rows(stage_flights(dataset.table("flights")), dataset.table, roles)


def rebuild_fact(
    warehouse: Warehouse, *, test_run: bool = False, strict: bool = False
) -> None:
    """Publish the staging view, then fully refresh the fact table from it."""
    warehouse.open("flights")
    staged = publish_staging_view(warehouse, test_run=test_run, strict=strict)
    if test_run:
        # Fetching the sample with take() reads only the first files. Below a join in the query
        # plan, the view's limit would launch a task for every file.
        staged = create_small_df(
            warehouse.spark, staged.take(TEST_RUN_FLIGHTS), staged.schema
        )
    fact = build_clustered_fact(
        staged, warehouse.table, estimate_fact_counts(staged, warehouse.table)
    )
    warehouse.replace(FACT, ClusteredRows(fact))


def drop_partition_column(fact: DataFrame) -> DataFrame:
    """Return fact rows without the partition column."""
    return fact.select(*FACT_SCHEMA.names)


def in_period(start_date: datetime.date, end_date: datetime.date) -> Column:
    """Return an inclusive date range predicate that enables partition pruning by month."""
    start = date_literal(start_date)
    end = date_literal(end_date)
    return F.col("month_start").between(month_start(start), end) & F.col(
        "date"
    ).between(start, end)


def in_months(months: Months) -> Column:
    """Return a predicate for fact rows in ``months`` that prunes all other partitions."""
    return _month_number_in(
        "nvl(year(month_start) * 12L + month(month_start), 0)", months
    )


def month_partitions(months: Months) -> list[Partition]:
    return [(month and month.isoformat(),) for month in months]


def filter_flights_by_months(
    flights: DataFrame, months: Months, partition_by: Collection[str] = ()
) -> DataFrame:
    """Filter source flights to ``months`` before staging.

    Partition and row group pruning require simple predicates on stored columns, so dated and
    undated flights are scanned separately. However, OR predicates involving a ``partition_by``
    column cannot prune row groups. If a date part is a partition column, each month length
    therefore gets its own scan, which excludes the months covered by the other scans.
    """
    valid_months = [start for start in months if start]
    year_filter = F.col("year").isin({start.year for start in valid_months})
    month_filter = F.col("month").isin({start.month for start in valid_months})
    is_requested = (
        year_filter
        & month_filter
        & _month_number_in("try_add(try_multiply(year, 12), month)", valid_months)
    )
    dated = flights.filter(is_requested & F.expr(IS_VALID_DATE_SQL))
    if None not in months:
        return dated
    undated = flights.filter(f"({IS_VALID_DATE_SQL}) IS NOT TRUE")
    if {"year", "month", "dayofmonth"}.isdisjoint(map(str.lower, partition_by)):
        return dated.union(undated.filter(_INVALID_DATE_SQL))
    remaining_undated = undated.filter(~is_requested.eqNullSafe(True))
    return reduce(
        DataFrame.union,
        map(remaining_undated.where, _INVALID_DATE_PREDICATES),
        flights.filter(is_requested),
    )


def _month_number_in(month_number_sql: str, months: Months) -> Column:
    """Match months as bigints for a hash lookup; dates would generate hundreds of branches."""
    month_numbers = [start.year * 12 + start.month if start else 0 for start in months]
    return F.expr(month_number_sql).isin(month_numbers)
