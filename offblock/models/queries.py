"""Entry points that run each model on a directory of input tables.

Predictive models train on the years before ``HOLDOUT_START_YEAR`` and predict from that year on.
"""

from pyspark.sql import DataFrame, SparkSession

from offblock.models import effects, explanations, forecast, profiles, regression, risk
from offblock.sources.dataset import read_flights
from offblock.sources.scratch import new_scratch_path

HOLDOUT_START_YEAR = 2007

_SCHEDULE_COLUMNS = [
    "date",
    "uniquecarrier",
    "flightnum",
    "origin",
    "dest",
    "crsdeptime",
]


def _get_model_and_holdout(
    spark: SparkSession, data_dir: str, target: risk.Target
) -> tuple[risk.RiskModel, DataFrame]:
    """Train and save a model, and return it with the holdout flights excluded from training."""
    flights = read_flights(spark, data_dir)
    model = risk.train(
        flights.filter(f"year < {HOLDOUT_START_YEAR}"),
        target,
        new_scratch_path(spark, "model"),
    )
    return model, flights.filter(f"year >= {HOLDOUT_START_YEAR}")


def _score_holdout(
    spark: SparkSession, data_dir: str, target: risk.Target
) -> DataFrame:
    model, holdout_df = _get_model_and_holdout(spark, data_dir, target)
    model.evaluate(holdout_df)
    label_sql = f"{target.sql} AS {target.name}"
    return model.score(holdout_df).selectExpr(
        *_SCHEDULE_COLUMNS, label_sql, "probability"
    )


def predict_delayed_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout flight's probability of arriving 15+ minutes late and its actual outcome."""
    return _score_holdout(spark, data_dir, risk.DELAY)


def predict_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout flight's cancellation probability and its actual outcome."""
    return _score_holdout(spark, data_dir, risk.CANCELLATION)


def delay_risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed holdout delay rates in bins of five percentage points."""
    model, holdout_df = _get_model_and_holdout(spark, data_dir, risk.DELAY)
    return model.calibration(holdout_df)


def explain_delay_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each holdout flight's delay risk into ranked place, time and carrier effects."""
    return explanations.explain(
        *_get_model_and_holdout(spark, data_dir, risk.DELAY), keep=_SCHEDULE_COLUMNS
    )


def delay_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank origin, destination, month, weekday, hour and carrier by importance for delay risk."""
    return explanations.rank_factors(
        *_get_model_and_holdout(spark, data_dir, risk.DELAY)
    )


def delay_place_time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival delay effect, in minutes, of each origin, carrier, month and weekday."""
    return effects.delay_effects(read_flights(spark, data_dir))


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay, taxi time and distance for each carrier."""
    return regression.arrival_delay_fit(read_flights(spark, data_dir))


def cluster_airport_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their departure delay profiles."""
    return profiles.cluster_airports(read_flights(spark, data_dir))


def forecast_monthly_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's forecast and actual monthly delay rates for the first holdout year."""
    return forecast.monthly_delay_forecast(
        read_flights(spark, data_dir), HOLDOUT_START_YEAR
    )
