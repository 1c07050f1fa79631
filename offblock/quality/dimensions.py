"""Check the fact table's dimension joins for missing attributes and row fan-out."""

import string
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.dates import flight_date, month_start
from offblock.operators.joins import join_lookup
from offblock.plans.fact import FILL_VALUES, ROLES, TableReader


def audit_join_keys(read_table: TableReader) -> DataFrame:
    """Find join keys that are null in a flight, missing from a dimension or duplicated in one.

    ``near_match`` flags unmatched keys that would match after trimming spaces and ignoring case.
    """
    stack_args = ", ".join(f"'{role.name}', {role.flight_key}" for role in ROLES)
    flight_keys = read_table("flights").selectExpr(
        f"stack({len(ROLES)}, {stack_args}) AS (key_role, key_value)",
        "1L AS used",
        "0L AS listed",
    )
    dimension_key_dfs = [
        read_table(role.table)
        .dropna(subset=role.table_key)
        .selectExpr(f"'{role.name}'", role.table_key, "0L", "1L")
        for role in ROLES
    ]
    normalized_key = F.translate(
        F.trim("key_value"), string.ascii_lowercase, string.ascii_uppercase
    )
    has_normalized_match = (
        F.max("listed").over(Window.partitionBy("key_role", normalized_key)) > 0
    )
    return (
        reduce(DataFrame.union, dimension_key_dfs, flight_keys)
        .groupBy("key_role", "key_value")
        .agg(F.sum("used").alias("flights"), F.sum("listed").alias("listed"))
        .withColumn("near_match", (F.col("listed") == 0) & has_normalized_match)
        .filter("listed <> 1")
        .selectExpr(
            "key_role",
            "key_value",
            "if(key_value IS NULL, 'null_key', if(listed = 0, 'unmatched', 'repeated')) AS problem",
            "flights",
            "listed AS reference_rows",
            "near_match",
        )
    )


def reconcile(fact: DataFrame, read_table: TableReader) -> DataFrame:
    """Reconcile monthly fact row counts with source flights, join fan-out and filled nulls.

    Only duplicate keys are joined, as they may fit in a broadcast when the full dimension does not.
    """
    flights = read_table("flights").withColumn("copies", F.lit(1).cast("bigint"))
    for role in ROLES:
        duplicate_keys = role.repeated_keys(read_table(role.table))
        flights = join_lookup(
            flights, duplicate_keys, [role.flight_key], weigh=read_table("flights")
        )
        flights = flights.withColumn("copies", F.expr("copies * nvl(matches, 1)")).drop(
            "matches"
        )
    source_metrics = flights.groupBy(
        month_start(flight_date()).alias("source_month")
    ).agg(
        F.count("*").alias("flight_rows"),
        F.expr("count_if(copies > 1) AS multiplied_flights"),
        F.max("copies").alias("max_copies"),
        *(
            F.expr(f"sum(if({name} IS NULL, copies, 0)) AS filled_{name}")
            for name in FILL_VALUES
        ),
    )
    fact_counts = fact.groupBy("month_start").agg(F.count("*").alias("fact_rows"))
    return (
        source_metrics.join(fact_counts, F.expr("source_month <=> month_start"), "full")
        .withColumn("month_start", F.coalesce("month_start", "source_month"))
        .select("month_start", "flight_rows", "fact_rows", *source_metrics.columns[2:])
        .fillna(0)
    )
