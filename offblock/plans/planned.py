"""Manifest-driven ingestion to Parquet, using the file paths in the download plan."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.plans.ingest import parse_lines
from offblock.schemas import BIGINT, STRING, struct
from offblock.session import run_concurrently, create_small_df
from offblock.sources import manifest
from offblock.sources.feeds import DIMENSION_FEEDS, FLIGHT_FEED, Feed, get_feed
from offblock.sources.lake import ACCEPTED, QUARANTINE_SCHEMA, REJECTED, Lake, lake_rows
from offblock.sources.landing import LANDED, NOT_LANDED, Delivery, DownloadFolder

_EMPTY_LINE = "empty"
_COUNT_COLUMNS = (
    "delivered_lines",
    "empty_lines",
    "quarantined_lines",
    "stored_rows",
    "null_values",
)
_REPORT_SCHEMA = struct(
    label=STRING,
    raw_path=STRING,
    parquet_path=STRING,
    status=STRING,
    **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
)


def ingest_planned(manifests: DataFrame, lake: Lake) -> DataFrame:
    """Ingest each file found at its ``raw_path`` and return a line count reconciliation report.

    The plan comes from the latest manifest. A file's typed rows overwrite its ``parquet_path``,
    and its rejected lines overwrite its ``quarantine_path``. Raw files are never modified.
    Labels with no manifest entry or no file are reported and do not block the others.
    """
    plan = manifest.build_download_plan(
        manifest.get_latest_manifest(manifests)
    ).collect()
    entries = [row for row in plan if row.status == "ok"]
    landing = DownloadFolder(
        lake.spark, lake.root, {row.label: row.raw_path for row in entries}
    )
    landed = [d for d in landing.resolve(list(landing.paths)) if d.status == LANDED]
    target_paths = {row.label: row.parquet_path for row in entries}
    jobs = [
        partial(_ingest_feed, lake, landing, feed, deliveries, target_paths)
        for feed in (FLIGHT_FEED, *DIMENSION_FEEDS.values())
        if (
            deliveries := [
                delivery for delivery in landed if get_feed(delivery.label) is feed
            ]
        )
    ]
    counts_by_label = {
        label: counts
        for result in run_concurrently(lake.spark, jobs)
        for label, counts in result
    }

    report_rows = []
    for row in plan:
        skipped_status = NOT_LANDED if row.status == "ok" else row.status
        status = "loaded" if row.label in counts_by_label else skipped_status
        counts = counts_by_label.get(row.label, [0] * len(_COUNT_COLUMNS))
        report_rows.append((row.label, row.raw_path, row.parquet_path, status, *counts))
    return create_small_df(lake.spark, report_rows, _REPORT_SCHEMA)


def quarantine_path(parquet_path: str) -> str:
    """Return the lake path for a planned file's rejected lines."""
    return parquet_path.replace("/parquet/", "/quarantine/")


def _ingest_feed(
    lake: Lake,
    landing: DownloadFolder,
    feed: Feed,
    deliveries: Sequence[Delivery],
    paths: dict[str, str],
) -> list[tuple[str, tuple[int, ...]]]:
    """Ingest a feed's deliveries and return each label with its ``_COUNT_COLUMNS`` values.

    A single job parses all files before any output is overwritten.
    """
    paths = {delivery.label: paths[delivery.label] for delivery in deliveries}
    lines = landing.raw_lines(feed, deliveries, lake.raw_folder(feed))
    df = lake_rows(parse_lines(lines, feed, deliveries), feed, "line = '' AS is_empty")
    outcome = F.when(F.col("is_empty"), _EMPTY_LINE).otherwise(F.col("outcome"))
    with lake.storage.working_folder(f"{lake.root}/_parsed") as temp_dir:
        df.withColumn("outcome", outcome).write.parquet(
            temp_dir, partitionBy=["label", "outcome"]
        )
        parsed = lake.spark.read.schema(df.schema).parquet(temp_dir)
        dropped_counts = (
            F.count_if(F.col("outcome") == kind) for kind in (_EMPTY_LINE, REJECTED)
        )
        line_counts = dict(
            parsed.groupBy("label")
            .agg(F.array(F.count("*"), *dropped_counts))
            .collect()
        )
        publish = partial(_publish, lake, feed, parsed)
        run_concurrently(
            lake.spark, [partial(publish, *target) for target in paths.items()]
        )
    stored_counts = _count_stored_rows_and_nulls(lake, feed, paths)
    return [
        (label, (*line_counts.get(label, (0, 0, 0)), *stored_counts[label]))
        for label in paths
    ]


def _publish(lake: Lake, feed: Feed, parsed: DataFrame, label: str, path: str) -> None:
    for outcome, columns, target_path in (
        (ACCEPTED, [*feed.schema.names, "undeclared"], path),
        (REJECTED, QUARANTINE_SCHEMA.names, quarantine_path(path)),
    ):
        partition_df = parsed.filter(
            (F.col("label") == label) & (F.col("outcome") == outcome)
        )
        partition_df.selectExpr(*columns).write.parquet(
            f"{lake.root}/{target_path}", "overwrite"
        )


def _count_stored_rows_and_nulls(
    lake: Lake, feed: Feed, paths: dict[str, str]
) -> dict[str, Sequence[int]]:
    """Return the number of rows and null values stored at each label's path."""
    folders = [f"{lake.root}/{path}" for path in paths.values()]
    null_count = F.expr(
        f"sum({' + '.join(f'int({name} IS NULL)' for name in feed.schema.names)})"
    )
    counts_by_folder = dict(
        lake.spark.read.schema(feed.schema)
        .parquet(*folders)
        .groupBy(F.expr("split_part(_metadata.file_path, '/', -2)"))
        .agg(F.array(F.count("*"), null_count))
        .collect()
    )
    return {
        label: counts_by_folder.get(path.split("/")[-1], (0, 0))
        for label, path in paths.items()
    }
