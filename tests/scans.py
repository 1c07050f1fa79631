"""Helpers for counting a job's table scans."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparison import get_physical_plan


def count_table_scans(df: DataFrame) -> Counter[str]:
    """Count the scans of each warehouse table in the physical plan."""
    return Counter(re.findall(r"Scan parquet \w+\.\w+\.(\w+)", get_physical_plan(df)))


@contextmanager
def counting_scans() -> Iterator[Counter[str]]:
    """Accumulate ``count_table_scans`` for every DataFrame collected or written in the block."""
    scan_counts = Counter()

    def patch_action(
        target_class: type, method: str, get_df: Callable[..., DataFrame]
    ) -> None:
        original = getattr(target_class, method)

        def wrapper(self, *args, **kwargs):
            scan_counts.update(count_table_scans(get_df(self)))
            return original(self, *args, **kwargs)

        patch.setattr(target_class, method, wrapper)

    with pytest.MonkeyPatch.context() as patch:
        patch_action(DataFrame, "collect", lambda df: df)
        for method in ("save", "parquet"):
            patch_action(DataFrameWriter, method, lambda writer: writer._df)
        yield scan_counts
