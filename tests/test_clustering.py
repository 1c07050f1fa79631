"""Test that the number of rows per task stays bounded as a clustered table grows."""

import datetime
from collections import Counter

from pyspark.sql import functions as F

from offblock.plans.fact import FACT
from offblock.plans.refresh import refresh_months
from offblock.plans.sandbox import fact_warehouse
from offblock.schemas import BIGINT, DATE, STRING, struct
from offblock.session import create_small_df
from tests.builders import make_flight, records_to_df, write_tables
from tests.comparison import collect_rows
from tests.writes import partitioned_writes

SIZES_SCHEMA = struct(
    month_start=DATE, origin_airport_city=STRING, origin=STRING, count=BIGINT
)

JULY = datetime.date(2007, 7, 1)


def count_rows_per_task(spark, sizes: list[tuple], **options) -> list[int]:
    """Return the simulated row count per task, treating each input row as ``count`` rows."""
    sizes_df = create_small_df(spark, sizes, SIZES_SCHEMA)
    clustered_df = FACT.arrange(sizes_df, sizes_df, **options)
    assignments = collect_rows(clustered_df.select(F.spark_partition_id(), "count"))
    assert len(assignments) == len(sizes)
    return [
        sum(count for partition_id, count in assignments if partition_id == task)
        for task in dict(assignments)
    ]


def test_more_months_increase_task_count_not_task_size(spark):
    sizes = [
        (JULY.replace(year=year), "Zeno", "AAA", 250_000) for year in range(1960, 2000)
    ]
    assert count_rows_per_task(spark, sizes, file_count=lambda *_: 1) == [500_000] * 20


def test_large_month_is_split_across_tasks(spark):
    sizes = [(JULY, "Zeno", f"A{number}", 100_000) for number in range(50)]
    sizes.append((None, "Zeno", "AAA", 7))
    assert sorted(count_rows_per_task(spark, sizes)) == [7, *[1_000_000] * 5]


def test_refresh_distributes_new_flights_across_tasks(spark, tmp_path):
    warehouse = fact_warehouse(
        spark, write_tables(tmp_path, {"flights": [make_flight(year=2006)]})
    )
    months = [JULY.replace(month=month) for month in (6, 7, 8)]
    new_flights_df = records_to_df(
        spark, [make_flight(year=2007, month=start.month) for start in months] * 10
    )
    with partitioned_writes() as written_dfs:
        refresh_months(warehouse, months, amend=new_flights_df.unionByName)
    (clustered_df,) = written_dfs
    assert (
        list(
            Counter(collect_rows(clustered_df.select(F.spark_partition_id()))).values()
        )
        == [10] * 3
    )
    assert warehouse.read(FACT).count() == 31
