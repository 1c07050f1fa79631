"""Check query plans and compare results to reference SQL on typical, edge-case and empty tables."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from offblock import statements
from offblock.registry import QUERIES
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = [name for name in QUERIES if statements.has_statement(name)]

# Queries without reference SQL have their own result tests, so they only run on empty input here.
CASES = [
    (name, tables) for tables in ("odd_dir", "small_dir") for name in QUERIES_WITH_SQL
]
CASES += [(name, "empty_dir") for name in QUERIES if name != "reopen_warehouse"]

_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


def _assert_scalable_plan(df: DataFrame) -> None:
    assert not _UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))


def _check_query(spark: SparkSession, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    _assert_scalable_plan(result_df)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, folder, statements.load_statement(name))
    else:
        assert result_df.isEmpty()


@pytest.fixture(scope="module")
def checks(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single small query leaves most cores idle.

    Intermediate writes get the same physical plan check as the final result.
    """
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        _assert_scalable_plan(df)
        original_init(writer, df)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_query
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield {
            (name, tables): pool.submit(
                _check_query, spark, name, request.getfixturevalue(tables)
            )
            for name, tables in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query(checks, name, tables):
    checks[name, tables].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
