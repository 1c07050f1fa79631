"""Estimate the effects of origin, carrier, month and weekday on arrival delay, in minutes.

Simple averages confound these factors: a carrier looks late because its hub is. A ridge regression
with one effect per level separates them. Each flight has one origin, so the origin block of the
normal equations is diagonal and is eliminated in Spark. Only the carrier, month and weekday
equations are collected and solved on the driver. Origin effects are back-substituted with a join.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.analytics.timetable import filter_valid_dates
from offblock.functions.dates import iso_weekday
from offblock.functions.outcomes import has_arrived, all_not_null
from offblock.schemas import BIGINT, DOUBLE, STRING, struct
from offblock.session import create_small_df
from offblock.sources.scratch import materialize

_INTERCEPT = "intercept=all"
_TERMS_SQL = f"array('{_INTERCEPT}', 'carrier=' || carrier, 'month=' || month, 'weekday=' || weekday)"
_SOLUTION_SCHEMA = struct(
    term=STRING, factor=STRING, factor_level=STRING, flights=BIGINT, effect=DOUBLE
)


def delay_effects(flights: DataFrame, penalty: float = 10) -> DataFrame:
    """Fit effects that minimise squared error plus ``penalty`` times the sum of squared effects."""
    cells = materialize(
        filter_valid_dates(
            flights.where(has_arrived() & all_not_null("origin", "uniquecarrier"))
        )
        .groupBy("origin", "uniquecarrier", "month", iso_weekday())
        .agg(F.count("*"), F.sum("arrdelay"))
        .toDF("origin", "carrier", "month", "weekday", "flights", "minutes")
    ).withColumn("term", F.explode(F.expr(_TERMS_SQL)))
    agg_exprs = F.sum("flights").alias("shared"), F.sum("minutes").alias("minutes")
    origin_term_totals = materialize(cells.groupBy("origin", "term").agg(*agg_exprs))
    origin_totals = origin_term_totals.where(F.col("term") == _INTERCEPT).selectExpr(
        "origin",
        "shared AS flights",
        "minutes AS all_minutes",
        f"shared + {penalty}D AS diagonal",
    )
    origin_terms = origin_term_totals.join(origin_totals, "origin")
    term_effects = create_small_df(
        flights.sparkSession,
        _solve_effects(cells, origin_terms, penalty),
        _SOLUTION_SCHEMA,
    )

    origin_effects = (
        origin_terms.join(term_effects.select("term", "effect"), "term")
        .groupBy("origin", "flights", "all_minutes", "diagonal")
        .agg(F.expr("sum(shared * effect) AS explained"))
        .selectExpr(
            "'origin' factor",
            "origin",
            "flights",
            "(all_minutes - explained) / diagonal",
        )
    )
    return term_effects.drop("term").union(origin_effects)


def _solve_effects(
    cells: DataFrame, origin_terms: DataFrame, penalty: float
) -> list[tuple]:
    """Solve the equations with origins eliminated and return a ``_SOLUTION_SCHEMA`` row per term."""
    terms = _collect_to_pandas(
        origin_terms.groupBy("term").agg(
            F.sum("shared").alias("flights"),
            F.expr("sum(minutes - shared * all_minutes / diagonal) AS target"),
        )
    ).sort_values("term", ignore_index=True)
    if terms.empty:
        return []
    gram_entries = cells.selectExpr(
        "term", f"explode({_TERMS_SQL}) AS other", "double(flights) AS entry"
    )
    other_terms = origin_terms.selectExpr(
        "origin", "term AS other", "shared AS also_shared"
    )
    origin_corrections = origin_terms.join(other_terms, "origin").selectExpr(
        "term", "other", "-shared / diagonal * also_shared"
    )
    entries = _collect_to_pandas(
        gram_entries.union(origin_corrections)
        .groupBy("term", "other")
        .agg(F.sum("entry").alias("entry"))
    )

    is_intercept = terms["term"] == _INTERCEPT
    get_indices = pd.Index(terms["term"]).get_indexer
    matrix = np.diag(np.where(is_intercept, 0.0, penalty))
    matrix[get_indices(entries["term"]), get_indices(entries["other"])] += entries[
        "entry"
    ].to_numpy()
    terms["effect"] = np.linalg.solve(matrix, terms["target"])
    terms[["factor", "factor_level"]] = terms["term"].str.split("=", n=1, expand=True)
    # Re-centre: only the penalty holds a factor's mean at 0, and rounding error dominates it at scale.
    means = terms.groupby("factor")["effect"].mean()
    terms["effect"] += is_intercept * means.sum() - terms["factor"].map(means)
    return terms[_SOLUTION_SCHEMA.names].to_records(index=False).tolist()


def _collect_to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()
