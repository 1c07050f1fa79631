"""Append-only streams: raw lines to the data lake, and flights to the fact table."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from offblock.plans.fact import (
    FACT,
    build_clustered_fact,
    estimate_fact_counts,
    month_partitions,
)
from offblock.plans.load import FLIGHTS_TABLE
from offblock.plans.refresh import collect_months
from offblock.plans.staging import stage_flights
from offblock.schemas import FLIGHTS, STRING, struct
from offblock.session import create_small_df
from offblock.sources import csv_lines
from offblock.sources.feeds import FLIGHT_FEED, YEARLY_SUFFIX
from offblock.sources.lake import QUARANTINE_SCHEMA, lake_rows
from offblock.sources.scratch import materialize
from offblock.sources.storage import Storage
from offblock.sources.warehouse import Warehouse


def ingest_lines(
    lines: DataFrame, landed_files: DataFrame, folder: str
) -> list[DataStreamWriter]:
    """Parse incoming flight lines and append them exactly once to the data lake in ``folder``.

    Valid and quarantined rows are two partitions of one file sink, so they commit atomically.
    """
    yearly_files = landed_files.filter(F.col("label").endswith(YEARLY_SUFFIX))
    parsed = csv_lines.parse(
        csv_lines.decode(lines.filter("length(line) > 0"), FLIGHT_FEED),
        yearly_files.select("file_id", "label", "header_line"),
        FLIGHT_FEED,
        on=["file_id"],
    )
    writer = lake_rows(parsed, FLIGHT_FEED).writeStream.format("parquet")
    return [writer.partitionBy("outcome").option("path", folder)]


def read_ingested(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the rows committed by ``ingest_lines``; ``kind`` selects accepted or rejected rows."""
    schema = StructType([*FLIGHTS, *QUARANTINE_SCHEMA, *struct(outcome=STRING)])
    if not Storage(spark).exists(folder):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(folder).filter(F.col("outcome") == kind)


def grow_fact(flights: DataFrame, warehouse: Warehouse) -> list[DataStreamWriter]:
    """Append flights to their month partitions in the fact table, however late they arrive.

    The same commit appends them to the flights table, which is the source for fact table refreshes
    and rebuilds. A micro-batch replayed after a failure is identified by its query id and batch
    id, so it is not appended twice.
    """
    source_table = dataclasses.replace(warehouse.create(FLIGHTS_TABLE), schema=FLIGHTS)
    warehouse.create(FACT)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        staged = stage_flights(batch_df)
        read_table = warehouse.table
        # Every micro-batch scan reads all columns, so count once to plan both tables' writes.
        sizes = materialize(
            estimate_fact_counts(staged, read_table, by=source_table.partition_by)
        )
        facts = build_clustered_fact(staged, read_table, sizes)
        warehouse.append_once(
            f"{query_id}-{batch_id}",
            (
                source_table,
                source_table.arrange(batch_df),
                source_table.partitions_of(sizes),
            ),
            (FACT, facts, month_partitions(collect_months(sizes, "month_start"))),
        )

    return [flights.writeStream.foreachBatch(append_batch)]
