"""Landing zones for downloads awaiting ingestion, backed by line tables or a folder of files."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.schemas import BIGINT, BINARY, STRING, struct
from offblock.session import run_concurrently, create_small_df
from offblock.sources import csv_lines, manifest
from offblock.sources.dataset import Dataset
from offblock.sources.feeds import Feed, get_feed
from offblock.sources.storage import Storage

LANDED = "landed"
NOT_LANDED = "not_landed"
NOT_LISTED = "not_listed"


@dataclass(frozen=True)
class Delivery:
    """The downloaded file a label resolves to, or a status explaining why it is missing."""

    label: str
    status: str
    file_id: int | None = None
    header_line: str | None = None
    line_end: str = "\n"


class LandingZone(Protocol):
    """Interface for resolving labels to downloaded files and reading their lines."""

    def resolve(self, labels: Sequence[str]) -> list[Delivery]:
        """Return one delivery per label, in input order."""

    def raw_lines(
        self, feed: Feed, deliveries: Sequence[Delivery], archive_dir: str
    ) -> DataFrame:
        """Read ``label`` and ``line`` from the deliveries' CSV files, skipping headers.

        Deliveries not yet stored as files are first written as CSV to ``archive_dir``.
        """


@dataclass(frozen=True)
class TableLandingZone:
    """Landing zone backed by ``landed_files``, the line tables and the manifest history.

    Each download is archived as CSV part files. Part size targets two parts per core, is clamped
    between ``min_part_lines`` and ``max_part_lines``, and is capped at roughly ``max_part_bytes``.
    """

    data: Dataset
    min_part_lines: int = 5_000
    max_part_lines: int = 1_000_000
    max_part_bytes: int = 32 << 20

    def resolve(self, labels: Sequence[str]) -> list[Delivery]:
        """Resolve each label to the latest download of the file listed in the latest manifest."""
        current_ids_df = manifest.get_current_ids(self.data.table("manifests"))
        downloads_df = self.data.table("landed_files").select(
            "persistent_id",
            F.struct("landed_at", "file_id", "header_line").alias("file"),
        )
        latest_by_label = dict(
            current_ids_df.filter(F.col("label").isin(list(labels)))
            .join(downloads_df, "persistent_id", "left")
            .groupBy("label")
            .agg(F.max("file"))
            .collect()
        )
        return [
            (
                Delivery(label, LANDED, file.file_id, file.header_line)
                if (file := latest_by_label.get(label))
                else Delivery(
                    label, NOT_LANDED if label in latest_by_label else NOT_LISTED
                )
            )
            for label in labels
        ]

    def raw_lines(
        self, feed: Feed, deliveries: Sequence[Delivery], archive_dir: str
    ) -> DataFrame:
        """Archive the deliveries as CSV files, then read their lines back from the archive."""
        self._save_as_csv(feed, deliveries, archive_dir)
        labels = [delivery.label for delivery in deliveries]
        return csv_lines.read_part_lines(self.data.spark, archive_dir, labels, feed)

    def _save_as_csv(
        self, feed: Feed, deliveries: Sequence[Delivery], archive_dir: str
    ) -> None:
        """Write each delivery byte for byte to size-limited part files, each with the header."""
        lines_df = self.data.table(feed.lines_table)
        lines_df = lines_df.filter(
            F.col("file_id").isin([d.file_id for d in deliveries])
        )
        part_counts = self._part_counts(lines_df, deliveries)
        files_df = create_small_df(
            self.data.spark,
            [
                (d.file_id, d.label, _header_bytes(d, feed), count, end - count)
                for d, count, end in zip(
                    deliveries, part_counts, accumulate(part_counts), strict=True
                )
            ],
            struct(
                file_id=BIGINT,
                label=STRING,
                header=BINARY,
                parts=BIGINT,
                first_part=BIGINT,
            ),
        )
        headers_df = files_df.selectExpr(
            "label",
            "explode(sequence(first_part, first_part + parts - 1)) AS part",
            "bigint(NULL) AS line_id",
            "string(header) AS line",
        )
        body_df = lines_df.join(F.broadcast(files_df), "file_id").selectExpr(
            "label",
            "first_part + pmod(xxhash64(line_id), parts)",
            "line_id",
            "string(line)",
        )
        (
            headers_df.union(body_df)
            .repartitionById(sum(part_counts), F.col("part").cast("int"))
            .sortWithinPartitions("label", "line_id")
            .select("label", "line")
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", compression=feed.compression)
            .partitionBy("label")
            .text(archive_dir)
        )

    def _part_counts(
        self, lines_df: DataFrame, deliveries: Sequence[Delivery]
    ) -> list[int]:
        sizes = (
            lines_df.groupBy("file_id")
            .agg(F.count("*"), F.sum(F.octet_length("line")))
            .collect()
        )
        lines_per_core = (
            sum(row[1] for row in sizes)
            / self.data.spark.sparkContext.defaultParallelism
        )
        lines_per_part = min(
            max(lines_per_core / 2, self.min_part_lines), self.max_part_lines
        )
        part_counts = {
            file_id: math.ceil(
                max(num_lines / lines_per_part, num_bytes / self.max_part_bytes)
            )
            for file_id, num_lines, num_bytes in sizes
        }
        return [part_counts.get(delivery.file_id, 1) for delivery in deliveries]


def _header_bytes(delivery: Delivery, feed: Feed) -> bytes:
    return delivery.header_line.encode(feed.encoding, "replace")


@dataclass(frozen=True)
class DownloadFolder:
    """Landing zone backed by a folder of raw downloads, named by label or located via ``paths``.

    Files are read in place. Uncompressed and bz2 files are splittable, so a large yearly file is
    read by many tasks. A file's modification time is used as its ID, so a newer download counts
    as a new delivery. Line endings (LF or CRLF) are detected from the header.
    """

    spark: SparkSession
    folder: str
    paths: Mapping[str, str] | None = None

    @classmethod
    def as_planned(cls, manifests_df: DataFrame, lake_root: str) -> "DownloadFolder":
        """Create a landing zone from the lake paths in the latest manifest's download plan."""
        plan_df = manifest.build_download_plan(
            manifest.get_latest_manifest(manifests_df)
        ).filter("status = 'ok'")
        return cls(
            manifests_df.sparkSession,
            lake_root,
            dict(plan_df.select("label", "raw_path").collect()),
        )

    def resolve(self, labels: Sequence[str]) -> list[Delivery]:
        """Locate each label's file and read its header."""
        return run_concurrently(
            self.spark, [partial(self._inspect, label) for label in labels]
        )

    def raw_lines(
        self, feed: Feed, deliveries: Sequence[Delivery], archive_dir: str
    ) -> DataFrame:
        """Read lines from the files in place. No copy is needed, so ``archive_dir`` is unused."""

        def read_delivery(delivery: Delivery) -> DataFrame:
            line_col = F.col("line")
            if delivery.line_end == "\r\n":
                line_col = F.regexp_replace(line_col, r"\r\z", "").alias("line")
            lines_df = csv_lines.read_file_lines(
                self.spark, self._path(delivery.label), feed
            )
            return lines_df.select(F.lit(delivery.label).alias("label"), line_col)

        return reduce(DataFrame.union, map(read_delivery, deliveries))

    def _path(self, label: str) -> str:
        return f"{self.folder}/{label if self.paths is None else self.paths[label]}"

    def _inspect(self, label: str) -> Delivery:
        if self.paths is not None and label not in self.paths:
            return Delivery(label, NOT_LISTED)
        storage = Storage(self.spark)
        path = self._path(label)
        if not storage.exists(path):
            return Delivery(label, NOT_LANDED)
        header = csv_lines.read_header(self.spark, path, get_feed(label))
        line_end = "\r\n" if header.endswith("\r") else "\n"
        return Delivery(
            label, LANDED, storage.modified_at(path), header.rstrip("\r"), line_end
        )
