"""Per-carrier linear regression of arrival delay on departure delay, taxi time and distance."""

from collections.abc import Collection
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.outcomes import has_arrived, all_not_null
from offblock.operators.joins import join_lookup
from offblock.sources.scratch import materialize

# Maps each predictor to the name of its coefficient column.
COEFFICIENTS = {
    "depdelay": "per_depdelay",
    "taxiout": "per_taxiout",
    "distance": "per_mile",
}

_EXPLAINED_SQL = " + ".join(
    f"{slope} * {predictor}" for predictor, slope in COEFFICIENTS.items()
)

# Predictors are treated as collinear if the determinant of their correlation matrix is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def arrival_delay_fit(flights: DataFrame, min_flights: int = 100) -> DataFrame:
    """Fit ordinary least squares for all carriers at once, with nulls where the fit is not unique.

    The first pass computes covariances, from which Cramer's rule gives the slopes. RMSE needs a
    second pass, because deriving it from the covariances loses precision when residuals are small.
    """
    valid_df = flights.filter(
        has_arrived() & all_not_null("uniquecarrier", *COEFFICIENTS)
    )
    fits = materialize(
        _solve_coefficients(
            _compute_moments(valid_df).filter(F.col("flights") >= min_flights)
        )
    )
    return (
        join_lookup(valid_df, fits, ["uniquecarrier"], "inner")
        .groupBy(*fits.columns)
        .agg(
            F.expr(
                f"sqrt(avg(pow(arrdelay - intercept - ({_EXPLAINED_SQL}), 2))) AS rmse"
            )
        )
    )


def _compute_moments(df: DataFrame) -> DataFrame:
    """Compute per-carrier means and covariances of the predictors and the arrival delay."""
    variables = (*COEFFICIENTS, "arrdelay")
    pairs = combinations_with_replacement(variables, 2)
    return df.groupBy("uniquecarrier").agg(
        F.count("*").alias("flights"),
        F.expr(" AND ".join(f"min({x}) < max({x})" for x in COEFFICIENTS)).alias(
            "all_vary"
        ),
        *(F.avg(name).alias(name) for name in variables),
        *(F.covar_pop(a, b).alias(_covariance_column_name(a, b)) for a, b in pairs),
    )


def _solve_coefficients(moments: DataFrame) -> DataFrame:
    def determinant(columns: Collection[str]) -> str:
        return _determinant_sql(
            [
                [_covariance_column_name(x, column) for column in columns]
                for x in COEFFICIENTS
            ]
        )

    variance_product = " * ".join(_covariance_column_name(x, x) for x in COEFFICIENTS)
    is_full_rank = f"all_vary AND {determinant(COEFFICIENTS)} > {_COLLINEARITY_TOLERANCE} * {variance_product}"
    slope_numerators = {
        slope: determinant(
            ["arrdelay" if other == x else other for other in COEFFICIENTS]
        )
        for x, slope in COEFFICIENTS.items()
    }
    return (
        moments.withColumn(
            "divisor", F.expr(f"if({is_full_rank}, {determinant(COEFFICIENTS)}, NULL)")
        )
        .selectExpr(
            "*",
            *(
                f"{numerator} / divisor AS {slope}"
                for slope, numerator in slope_numerators.items()
            ),
        )
        .selectExpr(
            "uniquecarrier",
            "flights",
            f"arrdelay - ({_EXPLAINED_SQL}) AS intercept",
            *slope_numerators,
        )
    )


def _covariance_column_name(a: str, b: str) -> str:
    return "_with_".join(sorted((a, b)))


def _determinant_sql(matrix: list[list[str]]) -> str:
    """Build SQL for the determinant of a small matrix by cofactor expansion along its first row."""
    first_row, *rest = matrix
    if not rest:
        return first_row[0]
    terms = [
        f"{'+-'[j % 2]} {term} * {_determinant_sql([row[:j] + row[j + 1 :] for row in rest])}"
        for j, term in enumerate(first_row)
    ]
    return f"({' '.join(terms)})"
