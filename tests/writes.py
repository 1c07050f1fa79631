"""Test helpers for capturing a job's writes and inspecting the data they shuffle and sort."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


@contextmanager
def partitioned_writes() -> Iterator[list[DataFrame]]:
    """Capture the DataFrame of each partitioned write in the block.

    Tasks in a partitioned write must sort all of their input rows.
    """
    captured_dfs = []
    original_partition_by = DataFrameWriter.partitionBy

    def capture_write(writer: DataFrameWriter, *columns: str) -> DataFrameWriter:
        if columns:
            captured_dfs.append(writer._df)
        return original_partition_by(writer, *columns)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "partitionBy", capture_write)
        yield captured_dfs


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the input column names of all shuffle exchanges in the physical plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))
