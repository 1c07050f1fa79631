"""Backfill multiple years of flights and reload redelivered years."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.plans.ingest import load_deliveries, resolve_years
from offblock.schemas import BIGINT, STRING, struct
from offblock.session import create_small_df
from offblock.sources.feeds import FLIGHT_FEED, YEARS, label_to_year, year_to_label
from offblock.sources.lake import Lake
from offblock.sources.landing import LANDED, Delivery, LandingZone


class BackfillLedger:
    """Checkpoints, stored in the lake, of the delivery and run that loaded each completed year."""

    def __init__(self, lake: Lake):
        self._lake = lake

    def start_run(self) -> int:
        """Register a new run and return its number, starting from 1."""
        path = self._lake.progress_path("backfill/runs")
        run_number = self._lake.storage.read_record(path).get("last_run", 0) + 1
        self._lake.storage.write_record(path, {"last_run": run_number})
        return run_number

    def finished_in(self, delivery: Delivery) -> int | None:
        """Return the number of the run that finished loading this exact delivery, or None."""
        record = self._lake.storage.read_record(self._path(delivery))
        return record.get("run") if record.get("file_id") == delivery.file_id else None

    def begin(self, delivery: Delivery) -> None:
        """Clear the year's checkpoint, since its data is unreliable until the load completes."""
        self._lake.storage.write_record(self._path(delivery), {})

    def finish(self, delivery: Delivery, run_number: int) -> None:
        """Mark the year as fully loaded from this delivery."""
        record = {"file_id": delivery.file_id, "run": run_number}
        self._lake.storage.write_record(self._path(delivery), record)

    def _path(self, delivery: Delivery) -> str:
        return self._lake.progress_path(f"backfill/{label_to_year(delivery.label)}")


def backfill(
    lake: Lake,
    landing: LandingZone,
    years: Iterable[int] = YEARS,
    *,
    years_per_job: int = 12,
    ledger: BackfillLedger | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load years whose current delivery is not in the lake, and report on all requested years.

    A year is recorded in the ledger only after its write completes. Any year left incomplete by
    an interrupted run is fully overwritten, so at most ``years_per_job`` years are reprocessed.
    """
    ledger = ledger or BackfillLedger(lake)
    run_number = ledger.start_run()
    deliveries = resolve_years(landing, years)
    runs = {d: ledger.finished_in(d) for d in deliveries if d.status == LANDED}
    for batch in batched([d for d in runs if runs[d] is None], years_per_job):
        for delivery in batch:
            ledger.begin(delivery)
        load_deliveries(lake, landing, batch, strict=strict)
        for delivery in batch:
            ledger.finish(delivery, run_number)
            runs[delivery] = run_number

    report = create_small_df(
        lake.spark,
        [
            (
                label_to_year(d.label),
                "loaded" if d in runs else d.status,
                d.file_id,
                runs.get(d),
            )
            for d in deliveries
        ],
        struct(file_year=BIGINT, status=STRING, file_id=BIGINT, loaded_in_run=BIGINT),
    )
    for count_column, reader in (
        ("lake_rows", lake.accepted),
        ("rejected_lines", lake.quarantine),
    ):
        counts = (
            reader(FLIGHT_FEED)
            .groupBy("file_year")
            .agg(F.count("*").alias(count_column))
        )
        report = report.join(counts, "file_year", "left").fillna(0, count_column)
    return report


@dataclass(frozen=True)
class DeliveryHistory:
    """Summary of all downloads of one year's file, regardless of the manifest."""

    year: int
    deliveries: int
    first: Delivery
    last: Delivery


def delivery_histories(
    landed_files: DataFrame, years: Iterable[int] = YEARS
) -> list[DeliveryHistory]:
    """Return the delivery history of each requested year with at least one download."""
    download = F.struct("landed_at", "file_id", "header_line")
    downloads_by_label = (
        landed_files.filter(
            F.col("label").isin([year_to_label(year) for year in years])
        )
        .groupBy("label")
        .agg(F.count("*"), F.min(download), F.max(download))
    )
    return [
        DeliveryHistory(
            label_to_year(label),
            count,
            Delivery(label, LANDED, first.file_id, first.header_line),
            Delivery(label, LANDED, last.file_id, last.header_line),
        )
        for label, count, first, last in downloads_by_label.collect()
    ]


def rerun_redelivered(
    lake: Lake, landing: LandingZone, histories: list[DeliveryHistory]
) -> DataFrame:
    """Reload each redelivered year from its latest delivery and return a before/after report."""
    counts_before = dict(
        lake.accepted(FLIGHT_FEED).groupBy("file_year").count().collect()
    )
    load_deliveries(lake, landing, [h.last for h in histories if h.deliveries > 1])
    stats_after = (
        lake.accepted(FLIGHT_FEED)
        .groupBy("file_year")
        .agg(F.count("*").alias("rows_after"), F.sum("arrdelay").alias("arrdelay_sum"))
    )
    report = create_small_df(
        lake.spark,
        [
            (h.year, h.deliveries, h.last.file_id, counts_before.get(h.year, 0))
            for h in histories
        ],
        struct(file_year=BIGINT, deliveries=BIGINT, file_id=BIGINT, rows_before=BIGINT),
    )
    return report.join(stats_after, "file_year", "left").fillna(0, "rows_after")
