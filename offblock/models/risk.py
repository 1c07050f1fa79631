"""Predict the risk of a flight delay or cancellation from schedule features only.

The model is a logistic regression with one weight per factor level. It is stored as a plain table
of weights, so scoring takes only a few joins, the model is easy to inspect, and the weights that
apply to a flight directly explain its predicted risk.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.analytics.timetable import filter_valid_dates
from offblock.functions.outcomes import DELAY_THRESHOLD_MINUTES
from offblock.models.evidence import effective_sample_weight
from offblock.operators.joins import join_lookup
from offblock.schemas import BIGINT, DOUBLE, STRING, struct
from offblock.session import create_small_df
from offblock.sources.scratch import checkpoint
from offblock.sources.storage import Storage

log = logging.getLogger(__name__)

# Categorical features known before departure, as SQL expressions over flights with a valid date.
FACTORS = {
    "carrier": "uniquecarrier",
    "origin": "origin",
    "dest": "dest",
    "month": "month",
    "weekday": "weekday(date) + 1",
    "hour": "if(crsdeptime BETWEEN 0 AND 2400, crsdeptime div 100 % 24, NULL)",
}

WEIGHTS_SCHEMA = struct(factor=STRING, level=STRING, flights=BIGINT, weight=DOUBLE)

_LEVEL_COLUMNS = [f"{factor}_level" for factor in FACTORS]

# Every flight has this term, so its count is the overall total.
_INTERCEPT_TERM = "all"

# Intraclass correlation of outcomes among flights with identical factor levels.
_CELL_CORRELATION = 0.02

# The optimiser runs one job per iteration; tasks with fewer cells than this are mostly overhead.
_CELLS_PER_TASK = 100_000


@dataclass(frozen=True)
class Target:
    """A prediction target: its column name and SQL expression (null if the outcome is unknown)."""

    name: str
    sql: str


DELAY = Target(
    "is_delayed",
    f"if(cancelled = 0 AND diverted = 0, arrdelay >= {DELAY_THRESHOLD_MINUTES}, NULL)",
)
CANCELLATION = Target("is_cancelled", "if(cancelled IN (0, 1), cancelled = 1, NULL)")

TARGETS = {"delay": DELAY, "cancellation": CANCELLATION}


def _with_factor_levels(flights: DataFrame) -> DataFrame:
    level_exprs = [
        f"string({sql}) AS {factor}_level" for factor, sql in FACTORS.items()
    ]
    return filter_valid_dates(flights).selectExpr("*", *level_exprs)


@dataclass(frozen=True)
class RiskModel:
    """The log odds of the average training flight, plus an additive weight per factor level.

    Each factor's weights average to 0 over the training flights. Null and unseen levels have no
    weight, so they are scored as average.
    """

    folder: str
    target: Target
    base_log_odds: float
    weights: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RiskModel":
        """Load the model that ``train`` saved to ``folder``."""
        metadata = Storage(spark).read_record(f"{folder}/model")
        if not metadata:
            raise FileNotFoundError(f"there is no model in {folder}")
        weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{folder}/weights")
        return cls(
            folder, Target(*metadata["target"]), metadata["base_log_odds"], weights
        )

    def score(self, flights: DataFrame) -> DataFrame:
        """Add ``<factor>_effect``, ``log_odds`` and ``probability`` to flights with valid dates."""
        scored_df = features_df = _with_factor_levels(flights)
        for factor in FACTORS:
            weights = self.weights.where(f"factor = '{factor}'").selectExpr(
                f"level AS {factor}_level", f"weight AS {factor}_effect"
            )
            scored_df = join_lookup(
                scored_df, weights, [f"{factor}_level"], weigh=features_df
            )
        effect_cols = [f"{factor}_effect" for factor in FACTORS]
        return (
            scored_df.drop(*_LEVEL_COLUMNS)
            .fillna(0.0, effect_cols)
            .withColumn(
                "log_odds", F.expr(" + ".join(effect_cols)) + self.base_log_odds
            )
            .withColumn("probability", F.expr("1 / (1 + exp(-log_odds))"))
        )

    def calibration(self, flights: DataFrame, bands: int = 20) -> DataFrame:
        """Return the observed outcome rate for each predicted probability bin."""
        return (
            self._with_outcomes(flights)
            .groupBy(
                (F.floor(F.col("probability") * bands) / bands).alias("band_start")
            )
            .agg(
                F.count("*").alias("flights"),
                F.avg("probability").alias("mean_probability"),
                F.avg("outcome").alias("observed_rate"),
            )
        )

    def evaluate(self, flights: DataFrame) -> dict:
        """Evaluate the model on flights with known outcomes and save the report alongside it.

        ROC AUC is computed over 3,001 narrow log-odds bins to avoid sorting the flights.
        """
        bins_df = (
            self._with_outcomes(flights)
            .groupBy(F.expr("floor(100 * greatest(-15, least(15, log_odds))) AS band"))
            .agg(
                F.count("*"),
                F.sum("outcome"),
                F.sum("probability"),
                F.expr("sum(pow(probability - outcome, 2))"),
            )
        )
        _, counts, positives, expected, sq_errors = (
            np.array(sorted(bins_df.collect())).reshape(-1, 5).T
        )
        negatives = counts - positives
        concordant_pairs = positives @ (negatives.cumsum() - negatives / 2)

        def safe_divide(numerator: float, denominator: float) -> float | None:
            return float(numerator / denominator) if denominator else None

        report = {
            "flights": int(counts.sum()),
            "observed_rate": safe_divide(positives.sum(), counts.sum()),
            "mean_probability": safe_divide(expected.sum(), counts.sum()),
            "brier_score": safe_divide(sq_errors.sum(), counts.sum()),
            "area_under_roc": safe_divide(
                concordant_pairs, positives.sum() * negatives.sum()
            ),
        }
        Storage(flights.sparkSession).write_record(f"{self.folder}/quality", report)
        log.info("quality of the %s model: %s", self.target.name, report)
        return report

    def _with_outcomes(self, flights: DataFrame) -> DataFrame:
        labelled_df = flights.withColumn("outcome", F.expr(self.target.sql).cast("int"))
        return self.score(labelled_df.where("outcome IS NOT NULL"))


def train(
    flights: DataFrame,
    target: Target,
    folder: str,
    shrinkage: float = 20,
    max_steps: int = 2000,
) -> RiskModel:
    """Fit a model on all flights with a known outcome and save it to ``folder``.

    Flights with identical factor levels are pre-aggregated into one weighted cell, so the cost of
    each iteration does not grow with flight volume. ``shrinkage`` is the precision of a normal
    prior on each weight: it pulls rare levels towards the average and has little effect on common
    ones. Every level gets a weight. If the fit does not converge within ``max_steps``, this raises
    ``ArithmeticError`` and saves nothing.
    """
    spark = flights.sparkSession
    base_log_odds, weights = _fit(
        checkpoint(_aggregate_cells(flights, target)), shrinkage, max_steps
    )
    create_small_df(spark, weights, WEIGHTS_SCHEMA).write.parquet(
        f"{folder}/weights", "overwrite"
    )
    metadata = {"target": [target.name, target.sql], "base_log_odds": base_log_odds}
    Storage(spark).write_record(f"{folder}/model", metadata)
    return RiskModel.load(spark, folder)


def _aggregate_cells(flights: DataFrame, target: Target) -> DataFrame:
    """Compute ``flights`` and ``evidence`` (effective sample size) per ``terms`` and ``label``."""
    terms = [F.concat(F.lit(f"{factor}="), f"{factor}_level") for factor in FACTORS]
    return (
        _with_factor_levels(flights)
        .groupBy(*_LEVEL_COLUMNS)
        .agg(
            F.expr(f"count({target.sql}) AS known"),
            F.expr(f"count_if({target.sql}) AS hits"),
        )
        .select(
            F.array_compact(F.array(*terms)).alias("terms"),
            effective_sample_weight(F.col("known"), _CELL_CORRELATION).alias("worth"),
            F.expr("stack(2, 1D, hits, 0D, known - hits) AS (label, flights)"),
        )
        .where("flights > 0")
        .selectExpr("terms", "label", "flights", "flights * worth AS evidence")
    )


def _term_counts(cells: DataFrame) -> pd.DataFrame:
    """Aggregate the cells per term and overall, returning one row per model coefficient."""
    return (
        cells.withColumn("term", F.explode(F.array_append("terms", _INTERCEPT_TERM)))
        .groupBy("term")
        .agg(
            F.count("*").alias("cells"),
            F.sum("flights").alias("flights"),
            F.expr("sum(flights * label) AS hits"),
            F.sum("evidence").alias("evidence"),
            F.expr("sum(evidence * label) AS evidence_of_hits"),
        )
        .toArrow()
        .to_pandas()
        .set_index("term")
        .sort_index()
    )


def _log_odds(positives: float, total: float) -> float:
    """Return the log odds, adding 0.5 to each class count so the result is always finite."""
    return math.log((positives + 0.5) / (total - positives + 0.5))


def _fit(
    cells: DataFrame, shrinkage: float, max_steps: int
) -> tuple[float, list[tuple]]:
    """Fit the model and return the baseline log odds and one ``WEIGHTS_SCHEMA`` row per level."""
    counts = _term_counts(cells)
    total = counts.reindex([_INTERCEPT_TERM], fill_value=0).iloc[0]
    levels = counts.drop(_INTERCEPT_TERM, errors="ignore")
    overall_log_odds = _log_odds(total.hits, total.flights)
    if levels.empty or total.hits in (0, total.flights):
        return overall_log_odds, []

    encoder = CountVectorizerModel.from_vocabulary(
        list(levels.index), "terms", "features"
    )
    model = LogisticRegression(
        weightCol="evidence",
        regParam=shrinkage / total.evidence,
        standardization=False,
        maxIter=max_steps,
        tol=1e-6,
    ).fit(encoder.transform(cells.coalesce(math.ceil(total.cells / _CELLS_PER_TASK))))
    if model.summary.totalIterations >= max_steps:
        raise ArithmeticError(f"the risk model did not converge in {max_steps} steps")

    levels[["factor", "level"]] = [term.split("=", 1) for term in levels.index]
    levels["weight"] = model.coefficients.toArray()
    means = (levels.weight * levels.evidence).groupby(
        levels.factor
    ).sum() / total.evidence
    levels["weight"] -= levels.factor.map(means)
    # Sample weights set the relative effects; correct the intercept to the unweighted base rate.
    intercept_offset = overall_log_odds - _log_odds(
        total.evidence_of_hits, total.evidence
    )
    weight_rows = levels[WEIGHTS_SCHEMA.names].to_records(index=False).tolist()
    return model.intercept + means.sum() + intercept_offset, weight_rows
