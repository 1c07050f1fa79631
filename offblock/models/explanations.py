"""Per-flight feature attributions and global feature importance for risk models.

The model is a sum of centred weights, so a factor's weight is exactly its Shapley value in log
odds relative to the average training flight. No sampling or surrogate model is involved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.models.risk import FACTORS, RiskModel

FACTOR_FAMILIES = {
    "place": ("origin", "dest"),
    "time": ("month", "weekday", "hour"),
    "carrier": ("carrier",),
}


def _with_family_effects(model: RiskModel, flights: DataFrame) -> DataFrame:
    return model.score(flights).withColumns(
        {
            f"{family}_effect": F.expr(
                " + ".join(f"{factor}_effect" for factor in factors)
            )
            for family, factors in FACTOR_FAMILIES.items()
        }
    )


def _rank_by_importance(scored: DataFrame, names: list[str]) -> DataFrame:
    """Rank effects by ``importance``, their mean absolute contribution to the log odds."""
    importances_sql = ", ".join(
        f"named_struct('importance', avg(abs({name}_effect)), 'factor', '{name}')"
        for name in names
    )
    return scored.selectExpr(
        f"posexplode(sort_array(array({importances_sql}), false))"
    ).selectExpr("bigint(pos + 1) AS factor_rank", "col.factor", "col.importance")


def rank_factors(model: RiskModel, flights: DataFrame) -> DataFrame:
    """Rank individual factors by importance for these flights, labelling each with its family."""
    family = F.coalesce(
        *(
            F.when(F.col("factor").isin(*factors), name)
            for name, factors in FACTOR_FAMILIES.items()
        )
    )
    ranking = _rank_by_importance(model.score(flights), list(FACTORS)).filter(
        "importance IS NOT NULL"
    )
    return ranking.select("factor_rank", "factor", family.alias("family"), "importance")


def explain(model: RiskModel, flights: DataFrame, keep: list[str]) -> DataFrame:
    """Score each flight and decompose its log odds into base, place, time and carrier terms.

    ``main_factor`` is the family with the largest absolute effect on the flight. The ``_importance``
    and ``_rank`` columns rank the families across all flights, and are the same in every row.
    """
    scored = _with_family_effects(model, flights)
    family_ranking = {
        row.factor: row
        for row in _rank_by_importance(scored, list(FACTOR_FAMILIES)).collect()
    }
    abs_effects_sql = ", ".join(
        f"struct(abs({name}_effect), '{name}')" for name in FACTOR_FAMILIES
    )
    return scored.select(
        *keep,
        "probability",
        F.lit(model.base_log_odds).alias("base_log_odds"),
        *(f"{name}_effect" for name in dict.fromkeys([*FACTOR_FAMILIES, *FACTORS])),
        F.expr(f"greatest({abs_effects_sql}).col2 AS main_factor"),
        *(
            F.lit(family_ranking[n].importance).cast("double").alias(f"{n}_importance")
            for n in FACTOR_FAMILIES
        ),
        *(
            F.lit(family_ranking[n].factor_rank).cast("bigint").alias(f"{n}_rank")
            for n in FACTOR_FAMILIES
        ),
    )
