"""Data dictionary of a warehouse's tables and views, with completeness metrics per column."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.plans.corrections import CORRECTION_COLUMNS
from offblock.plans.fact import FACT
from offblock.plans.load import FLIGHTS_TABLE, LINEAGE_COLUMNS
from offblock.schemas import BIGINT, STRING, struct
from offblock.session import create_small_df
from offblock.sources.tables import identifier
from offblock.sources.warehouse import Warehouse

# Internal pipeline columns, excluded from the data dictionary.
_METADATA_COLUMNS = {
    FACT.name: FACT.partition_by,
    FLIGHTS_TABLE.name: (*LINEAGE_COLUMNS.names, *CORRECTION_COLUMNS.names),
}

_COLUMN_LIST_SCHEMA = struct(
    counted_in=STRING,
    place=BIGINT,
    object_name=STRING,
    column_name=STRING,
    object_kind=STRING,
    data_type=STRING,
    description=STRING,
)
_COLUMN_COUNTS_SCHEMA = struct(
    counted_in=STRING, row_count=BIGINT, place=BIGINT, present=BIGINT
)


def build_data_dictionary(
    warehouse: Warehouse, without: Collection[str] = ()
) -> DataFrame:
    """Return the type, description, row count and null count of every column.

    Each table or view is scanned at most once. If a view exposes all of a table's rows and columns
    unchanged, the table reuses that view's counts.
    """
    spark = warehouse.spark
    relations, views = {}, []
    for entry in spark.catalog.listTables(warehouse.database):
        if entry.isTemporary or entry.name in without:
            continue
        df, metadata_columns = warehouse.table(entry.name), _METADATA_COLUMNS.get(
            entry.name, ()
        )
        data_columns = [
            identifier(column)
            for column in df.columns
            if column not in metadata_columns
        ]
        relations[entry.name] = df.selectExpr(*data_columns)
        if entry.tableType == "VIEW":
            views.append(entry.name)

    column_records = []
    count_dfs = [create_small_df(spark, [], _COLUMN_COUNTS_SCHEMA)]
    for name, df in relations.items():
        kind = "view" if name in views else "table"
        source = name
        if kind == "table":
            source = next(
                (view for view in views if _view_covers_table(relations[view], df)),
                name,
            )
        for field in df.schema:
            position = relations[source].columns.index(field.name)
            details = field.dataType.simpleString(), field.metadata.get("comment")
            column_records.append(
                (source, position, name, field.name.lower(), kind, *details)
            )
        if source == name:
            non_null_counts = ", ".join(
                f"count({identifier(column)})" for column in df.columns
            )
            totals = df.selectExpr(
                "count(*) AS row_count", f"array({non_null_counts}) AS present"
            )
            count_dfs.append(
                totals.select(F.lit(name), "row_count", F.posexplode("present"))
            )
    return (
        reduce(DataFrame.union, count_dfs)
        .join(
            create_small_df(spark, column_records, _COLUMN_LIST_SCHEMA),
            ["counted_in", "place"],
        )
        .selectExpr(
            "object_name",
            "column_name",
            "object_kind",
            "data_type",
            "row_count",
            "row_count - present AS null_count",
            "description",
        )
    )


def _view_covers_table(view: DataFrame, table: DataFrame) -> bool:
    """Check whether selecting the table's columns from both gives equivalent optimized plans."""

    def get_optimized_plan(df: DataFrame):
        row_structs = df.selectExpr(
            f"struct({', '.join(map(identifier, table.columns))})"
        )
        return row_structs._jdf.queryExecution().optimizedPlan()

    return set(table.columns) <= set(view.columns) and get_optimized_plan(
        view
    ).sameResult(get_optimized_plan(table))
