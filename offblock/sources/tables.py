"""Physical table layout (partitioning and clustering) and partition overwrites."""

import math
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.operators.narrowing import with_packed_numerics
from offblock.session import create_small_df
from offblock.sources.clustering import FileCount, repartition_by_cluster
from offblock.sources.storage import Storage

# The directory name Spark uses for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The values of a table's partition columns, as strings.
Partition = Sequence[str | None]


@dataclass(frozen=True)
class ClusteredRows:
    """A DataFrame that is already repartitioned and sorted for its target table."""

    rows: DataFrame


@dataclass(frozen=True)
class Table:
    """A table's name, schema and physical layout.

    Only partitioned tables can be clustered. Each file is sorted by a single task; the default
    ``rows_per_file`` corresponds to about 600 MB of fact rows in that task's memory.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    rows_per_file: int = 1_000_000

    @classmethod
    def from_record(cls, name: str, record: dict) -> "Table":
        schema = StructType.fromJson(record["schema"])
        return cls(
            name, schema, tuple(record["partition_by"]), tuple(record["cluster_by"])
        )

    def as_record(self) -> dict:
        """Return the layout as a JSON-serializable dict that ``from_record`` can read."""
        return {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "cluster_by": self.cluster_by,
        }

    def arrange(
        self,
        df: DataFrame | ClusteredRows,
        sizes: DataFrame | None = None,
        file_count: FileCount | None = None,
    ) -> DataFrame:
        """Repartition for writing, with few files per partition but many tasks for large ones.

        The files of a clustered table cover disjoint ranges of the clustering columns, so filters
        on those columns can skip entire files. See ``repartition_by_cluster`` for the other
        parameters. If ``sizes`` is omitted, row counts are computed from ``df``.
        """
        if isinstance(df, ClusteredRows):
            return df.rows
        if not self.partition_by:
            return df.hint("rebalance")
        keys = (*self.partition_by, *self.cluster_by)
        if not self.cluster_by:
            rebalanced = with_packed_numerics(
                df, lambda packed: packed.hint("rebalance", *keys), keys
            )
            return self.in_file_order(rebalanced)
        if sizes is None:
            sizes = df.groupBy(*keys).count()
        return self.in_file_order(self.distribute(df, sizes, file_count))

    def distribute(
        self, df: DataFrame, sizes: DataFrame, file_count: FileCount | None = None
    ) -> DataFrame:
        """Repartition for a clustered table. Needs only the partition and clustering columns."""
        file_count = file_count or (
            lambda _, row_count: math.ceil(row_count / self.rows_per_file)
        )
        return repartition_by_cluster(
            df, sizes, self.partition_by, self.cluster_by, file_count
        )

    def in_file_order(self, df: DataFrame) -> DataFrame:
        """Sort each Spark partition by the partition and clustering columns, as in ``arrange``."""
        return df.sortWithinPartitions(*self.partition_by, *self.cluster_by)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in ``df``; empty for an unpartitioned table."""
        if not self.partition_by:
            return []
        string_columns = (F.col(column).cast("string") for column in self.partition_by)
        partitions_df = df.select(*self.partition_by).distinct().select(*string_columns)
        return [tuple(row) for row in partitions_df.collect()]

    def within(self, partitions: Iterable[Partition]) -> Column:
        """Build a partition-pruning predicate that matches only the given partitions."""
        if not self.partition_by:
            return F.lit(True)
        key_parts = F.array(
            *(F.col(column).cast("string") for column in self.partition_by)
        )
        partition_keys = [
            "/".join(value or "" for value in values) for values in partitions
        ]
        return F.array_join(key_parts, "/", null_replacement="").isin(partition_keys)

    def writer(
        self, prepared_df: DataFrame, overwrite: str = "static"
    ) -> DataFrameWriter:
        """Build a writer that overwrites all data ('static') or written partitions ('dynamic')."""
        return (
            prepared_df.selectExpr(*map(identifier, self.schema.names))
            .write.format("parquet")
            .mode("overwrite")
            .options(partitionOverwriteMode=overwrite, compression="zstd")
            .partitionBy(*self.partition_by)
        )

    def overwrite_partitions(
        self,
        prepared_df: DataFrame,
        folder: str,
        even_if_empty: Iterable[Partition] = (),
    ) -> None:
        """Overwrite the partitions in ``folder`` that receive rows, leaving the rest untouched.

        ``even_if_empty`` lists the values of partitions that must be truncated even if they
        receive no new rows.
        """
        spark = prepared_df.sparkSession
        storage = Storage(prepared_df.sparkSession)
        paths = [f"{folder}/{self._partition_path(values)}" for values in even_if_empty]
        existing_files = {
            path: files for path in paths if (files := storage.names(path))
        }
        self.writer(prepared_df, overwrite="dynamic").save(folder)
        # File names are unique per write, so an unchanged listing means no rows were written there.
        data_schema = StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )
        for path, files in existing_files.items():
            if storage.names(path) == files:
                create_small_df(spark, [], data_schema).write.parquet(path, "overwrite")

    def append(self, prepared_df: DataFrame, folder: str, prefix: str) -> None:
        """Append files directly to ``folder``. The file name ``prefix`` must be unique."""
        # A distinct attempt id avoids committing output left behind by an interrupted write.
        options = {
            "mapreduce.output.basename": prefix,
            "mapreduce.job.application.attempt.id": zlib.crc32(prefix.encode()) >> 1,
        }
        self.writer(prepared_df).mode("append").options(**options).save(folder)

    def _partition_path(self, values: Partition) -> str:
        return "/".join(
            f"{column}={_NULL_PARTITION if value is None else value}"
            for column, value in zip(self.partition_by, values, strict=True)
        )


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
