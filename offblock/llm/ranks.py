"""Distributed row numbering for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.operators.windows import running_total


class BucketedRanker:
    """Ranks rows within each ``group_cols`` group, ordered by a hash of ``tiebreak_cols``.

    The hash's leading bits split each group into roughly as many buckets (the ``cell`` column) as
    there are shuffle partitions. Rows are counted per bucket, then numbered within each bucket and
    offset by the row count of the preceding ones. Ranks do not depend on the number of buckets.
    """

    def __init__(
        self, df: DataFrame, group_cols: Sequence[str], tiebreak_cols: Sequence[str]
    ):
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._order = [F.xxhash64(*tiebreak_cols), *tiebreak_cols]
        self._group = list(group_cols)
        hash_prefix = F.shiftright(
            self._order[0], 64 - num_partitions.bit_length()
        ).alias("part")
        bucket_key = F.struct(*group_cols, hash_prefix)
        # Nullable fields on both sides avoid a cast in the join and another shuffle for the window.
        self._cell_type = df.select(bucket_key).schema[0].dataType.toNullable()
        self._rows = df.withColumn("cell", bucket_key.cast(self._cell_type))

    def cells(self) -> DataFrame:
        """Return each bucket's key, group columns, row count and in-group offset (``before``)."""
        bucket_key = F.struct(*self._group, "part").cast(self._cell_type)
        return (
            self._rows.select("cell.*")
            .groupBy(*self._group, "part")
            .agg(F.count("*").alias("rows"))
            .withColumn(
                "before", running_total("rows", self._group, "part") - F.col("rows")
            )
            .select(bucket_key.alias("cell"), *self._group, "rows", "before")
        )

    def ranked(self, buckets: DataFrame) -> DataFrame:
        """Return the rows with a zero-based ``rank`` and any extra columns from ``buckets``."""
        row_number = F.row_number().over(
            Window.partitionBy("cell").orderBy(*self._order)
        )
        return (
            self._rows.join(buckets.drop(*self._group, "rows"), "cell")
            .withColumn("rank", F.col("before") + row_number - 1)
            .drop("cell", "before")
        )
