"""Data lake storage for each feed's raw CSV, parsed Parquet and quarantined records.

    <feed>/csv/label=<label>/                       raw lines with their header
    <feed>/parquet/outcome=accepted/[file_year=Y/]  parsed rows
    <feed>/parquet/outcome=rejected/[file_year=Y/]  quarantined lines, with file and reject reason
    <feed>/_files/                                  each ingested file's ID and undeclared columns

Accepted and rejected rows are two partitions of a single write, so each file is decompressed and
parsed only once, without caching.
"""

from collections.abc import Collection
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from offblock.schemas import BIGINT, STRING, struct
from offblock.session import create_small_df
from offblock.sources.feeds import FLIGHT_FEED, Feed
from offblock.sources.scratch import new_scratch_path
from offblock.sources.storage import Storage
from offblock.sources.tables import Table

ACCEPTED = "accepted"
REJECTED = "rejected"

QUARANTINE_SCHEMA = struct(
    file_id=BIGINT, label=STRING, reject_reason=STRING, bad_column=STRING, line=STRING
)

UNDECLARED_SCHEMA = struct(
    label=STRING,
    undeclared=ArrayType(struct(column_no=BIGINT, column_name=STRING, value=STRING)),
)


def lake_rows(parsed_df: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Project parsed lines to the lake schema, keeping the raw line only for rejected rows."""
    return parsed_df.selectExpr(
        *feed.schema.names,
        "undeclared",
        *(name for name in QUARANTINE_SCHEMA.names if name != "line"),
        "if(reject_reason IS NULL, NULL, line) AS line",
        f"if(reject_reason IS NULL, '{ACCEPTED}', '{REJECTED}') AS outcome",
        *extra_cols,
    )


class Lake:
    """Stores all feeds under one root path, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.storage = Storage(spark)
        self.root = self.storage.absolute(root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def raw_folder(self, feed: Feed) -> str:
        return f"{self.root}/{feed.folder}/csv"

    def parquet_folder(self, feed: Feed) -> str:
        return f"{self.root}/{feed.folder}/parquet"

    def typed_folder(self, feed: Feed, outcome: str = ACCEPTED) -> str:
        return f"{self.parquet_folder(feed)}/outcome={outcome}"

    def progress_path(self, name: str) -> str:
        return f"{self.root}/_progress/{name}"

    def accepted(self, feed: Feed) -> DataFrame:
        """Read the feed's accepted rows. Flights have a leading ``file_year`` column."""
        return self._read(feed, ACCEPTED, feed.schema)

    def quarantine(self, feed: Feed) -> DataFrame:
        """Read the feed's rejected lines with their source file and reject reason."""
        return self._read(feed, REJECTED, QUARANTINE_SCHEMA)

    def with_undeclared(self, feed: Feed) -> DataFrame:
        """Read the accepted rows with their file ``label`` and ``undeclared`` column values."""
        return self._read(
            feed, ACCEPTED, StructType([*feed.schema, *UNDECLARED_SCHEMA])
        )

    def files(self, feed: Feed) -> dict[str, dict]:
        """Return the last ingested ``file_id`` and its ``undeclared`` columns, keyed by label."""
        return self.storage.read_record(f"{self.root}/{feed.folder}/_files")

    def file_ids(self, feed: Feed) -> dict[str, int]:
        return {
            label: metadata["file_id"] for label, metadata in self.files(feed).items()
        }

    def note_files(self, feed: Feed, files: dict[str, dict]) -> None:
        self.storage.write_record(
            f"{self.root}/{feed.folder}/_files", self.files(feed) | files
        )

    def replace(self, feed: Feed, parsed_df: DataFrame) -> None:
        """Overwrite all rows of a dimension feed. A failed write leaves existing data intact."""
        df = lake_rows(parsed_df, feed)
        table = Table(feed.table, df.schema, partition_by=("outcome",))
        partitions = [(ACCEPTED,), (REJECTED,)]
        table.overwrite_partitions(
            df, self.parquet_folder(feed), even_if_empty=partitions
        )

    def replace_years(self, years: Collection[int], parsed_df: DataFrame) -> None:
        """Overwrite the given ``file_year`` partitions of flights, leaving other years intact."""
        df = lake_rows(parsed_df, FLIGHT_FEED, "file_year")
        table = Table(
            FLIGHT_FEED.table, df.schema, partition_by=("outcome", "file_year")
        )
        partitions = product((ACCEPTED, REJECTED), years)
        table.overwrite_partitions(
            df, self.parquet_folder(FLIGHT_FEED), even_if_empty=partitions
        )

    def _read(self, feed: Feed, outcome: str, schema: StructType) -> DataFrame:
        if feed.folder == FLIGHT_FEED.folder:
            schema = StructType([*struct(file_year=BIGINT), *schema])
        folder = self.typed_folder(feed, outcome)
        if not self.storage.exists(folder):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(folder).select(*schema.names)
