"""Test exact models against dense linear algebra and predictive models on held-out flights."""

import numpy as np
import pandas as pd
import pytest

from offblock.models import explanations, forecast, queries, regression, risk
from offblock.sources.dataset import read_flights
from tests.builders import make_flight, records_to_df, write_tables
from tests.comparison import assert_same_rows, fetch_duckdb_rows, collect_rows


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_regression_matches_least_squares(spark, odd_dir):
    carriers = fetch_duckdb_rows(
        odd_dir,
        """SELECT uniquecarrier, list([1, depdelay, taxiout, distance, arrdelay]) FROM flights
        WHERE cancelled = 0 AND diverted = 0 AND uniquecarrier IS NOT NULL
            AND depdelay + taxiout + distance + arrdelay IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 100""",
    )
    expected = []
    for carrier, rows in carriers:
        x, y = np.array(rows)[:, :4], np.array(rows)[:, 4]
        coefs = np.linalg.lstsq(x, y)[0]
        expected.append(
            (carrier, len(rows), *coefs, np.sqrt(np.mean((x @ coefs - y) ** 2)))
        )
    assert len(expected) == 3
    assert_same_rows(queries.arrival_delay_regression(spark, odd_dir), expected)


def test_regression_returns_null_without_unique_solution(spark):
    def make_flights(carrier: str, taxiout, distance) -> list[dict]:
        return [
            make_flight(
                uniquecarrier=carrier,
                depdelay=n,
                taxiout=taxiout(n),
                distance=distance(n),
            )
            | {"arrdelay": 3 + 2 * n - taxiout(n)}
            for n in range(100)
        ]

    rows = make_flights("constant", lambda n: 0.1, lambda n: n % 7)
    rows += make_flights("collinear", lambda n: 0.3 * n + n % 7, lambda n: n % 7)
    rows += make_flights("perfect", lambda n: n % 5, lambda n: n % 7)
    rows += make_flights("too few", lambda n: n % 5, lambda n: n % 7)[1:]
    expected = [(name, 100, *[None] * 5) for name in ("constant", "collinear")]
    expected.append(("perfect", 100, 3.0, 2.0, -1.0, 0.0, 0.0))
    assert_same_rows(regression.arrival_delay_fit(records_to_df(spark, rows)), expected)


def test_effects_match_dense_ridge_regression(spark, odd_dir):
    rows = fetch_duckdb_rows(
        odd_dir,
        """SELECT origin, uniquecarrier, month::TEXT, isodow(date)::TEXT, 'all', arrdelay
        FROM (${dated_flights})
        WHERE arrived AND origin IS NOT NULL AND uniquecarrier IS NOT NULL""",
    )
    factors = ["origin", "carrier", "month", "weekday", "intercept"]
    levels = sorted({(idx, row[idx]) for row in rows for idx in range(len(factors))})
    x = np.array([[row[idx] == level for idx, level in levels] for row in rows], float)
    penalty = np.diag([0 if factors[idx] == "intercept" else 10 for idx, _ in levels])
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ [row[-1] for row in rows])
    expected = [
        (factors[idx], level, int(flight_count), effect)
        for (idx, level), flight_count, effect in zip(
            levels, x.sum(axis=0), effects, strict=True
        )
    ]
    assert_same_rows(queries.delay_place_time_effects(spark, odd_dir), expected)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_airport_clusters_are_compact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    filters = [
        "crsdeptime < 1200",
        "crsdeptime >= 1200",
        "month IN (12, 1, 2)",
        "month IN (6, 7, 8)",
    ]
    profiles = fetch_duckdb_rows(
        data_dir,
        f"""SELECT origin, {", ".join(f"avg((depdelay >= 15)::INT) FILTER ({s})" for s in filters)}
        FROM flights WHERE cancelled = 0 AND origin IS NOT NULL AND depdelay IS NOT NULL
        GROUP BY origin HAVING {" AND ".join(f"count_if({s}) >= 10" for s in filters)}""",
    )
    actual = collect_rows(
        queries.cluster_airport_profiles(spark, data_dir).orderBy(
            "later_rate", "origin"
        )
    )
    assert_same_rows([row[:5] for row in actual], profiles)

    points = np.array([row[1:5] for row in actual])
    labels = np.array([row[5] for row in actual])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    baseline_sse = sum(
        ((chunk - chunk.mean(axis=0)) ** 2).sum() for chunk in np.array_split(points, 4)
    )
    assert (assigned_distances**2).sum() <= baseline_sse + 1e-12


_CANCELLED = "if(cancelled IN (0, 1), cancelled, NULL)"


@pytest.mark.parametrize(
    ("query", "outcome", "tables", "least_gain"),
    [
        (
            queries.predict_delayed_arrival,
            "if(arrived, delayed, NULL)",
            "medium_dir",
            0.02,
        ),
        (queries.predict_cancellation, _CANCELLED, "medium_dir", -0.03),
        (queries.predict_cancellation, _CANCELLED, "large_dir", 0.01),
    ],
)
def test_risk_model_auc_against_carrier_baseline(
    spark, request, query, outcome, tables, least_gain
):
    data_dir = request.getfixturevalue(tables)
    train_sql = "FROM (${dated_flights}) WHERE year < 2007"
    rates = dict(
        fetch_duckdb_rows(
            data_dir,
            f"SELECT uniquecarrier, avg({outcome}::INT) {train_sql} GROUP BY 1",
        )
    )
    ((base_rate,),) = fetch_duckdb_rows(
        data_dir, f"SELECT avg({outcome}::INT) {train_sql}"
    )
    ((holdout_count,),) = fetch_duckdb_rows(
        data_dir, "SELECT count(*) FROM (${dated_flights}) WHERE year >= 2007"
    )

    scored = query(spark, data_dir).toArrow().to_pandas()
    assert len(scored) == holdout_count
    assert scored["probability"].between(0, 1).all()
    assert scored["probability"].mean() == pytest.approx(base_rate, rel=0.25)

    labeled = scored[scored.iloc[:, -2].notna()]
    labels = labeled.iloc[:, -2].astype(bool)
    baseline = (
        labeled["uniquecarrier"]
        .map(rates, na_action="ignore")
        .astype(float)
        .fillna(base_rate)
    )
    auc_gain = area_under_roc(labeled["probability"], labels) - area_under_roc(
        baseline, labels
    )
    assert auc_gain >= least_gain


@pytest.fixture(scope="module")
def planted_flights(spark):
    """Return synthetic flights whose delay depends only on origin (strongly) and hour (weakly)."""
    rows = [
        make_flight(
            origin=origin,
            crsdeptime=hour * 100,
            arrdelay=30 if n < delay_pct + hour // 2 else 0,
        )
        for origin, delay_pct in (("AAA", 10), ("B=B", 60), (None, 30))
        for hour in (6, 18)
        for n in range(100)
    ]
    return records_to_df(spark, rows * 3)


@pytest.fixture(scope="module")
def planted_model(planted_flights, tmp_path_factory):
    return risk.train(
        planted_flights, risk.DELAY, str(tmp_path_factory.mktemp("model"))
    )


def test_saved_model_scores_unseen_levels_and_ignores_outcomes(spark, planted_model):
    flights = [
        make_flight(flightnum=1),
        make_flight(flightnum=2, arrdelay=300, depdelay=300, cancelled=1, tailnum="N9"),
        make_flight(flightnum=3, origin="NEW"),
        make_flight(flightnum=4, origin=None),
        make_flight(flightnum=5, origin="B=B"),
        make_flight(flightnum=6, month=13),
    ]
    scored_df = risk.RiskModel.load(spark, planted_model.folder).score(
        records_to_df(spark, flights)
    )
    probs = dict(collect_rows(scored_df.select("flightnum", "probability")))
    assert probs.keys() == {1, 2, 3, 4, 5}
    assert probs[1] == probs[2] < probs[3] == probs[4] < probs[5]


def test_evaluation_metrics_match_scores(planted_model, planted_flights):
    scored = planted_model.score(planted_flights).toArrow().to_pandas()
    probs = scored["probability"]
    is_delayed = scored["arrdelay"] >= 15
    assert planted_model.evaluate(planted_flights) == pytest.approx(
        {
            "flights": len(scored),
            "observed_rate": is_delayed.mean(),
            "mean_probability": probs.mean(),
            "brier_score": ((probs - is_delayed) ** 2).mean(),
            "area_under_roc": area_under_roc(probs, is_delayed),
        }
    )


def test_calibration_recovers_true_rates(planted_flights, tmp_path):
    # Flights with identical features add little evidence at any count, so vary the month.
    full_year_df = planted_flights.selectExpr(
        "* EXCEPT (month)", "explode(sequence(1L, 12L)) AS month"
    )
    model = risk.train(full_year_df, risk.DELAY, str(tmp_path))
    bins = collect_rows(model.calibration(planted_flights, bands=10))
    assert (
        sum(flight_count for _, flight_count, _, _ in bins) == planted_flights.count()
    )
    for lower_bound, _, predicted, observed in bins:
        assert lower_bound <= predicted < lower_bound + 0.1
        assert predicted == pytest.approx(observed, abs=0.06)


def test_explanations_are_additive_and_identify_true_factors(
    planted_model, planted_flights
):
    effects = (
        explanations.explain(planted_model, planted_flights, ["origin"])
        .toArrow()
        .to_pandas()
    )
    log_odds = effects[
        ["base_log_odds", "place_effect", "time_effect", "carrier_effect"]
    ].sum(axis=1)
    assert np.allclose(1 / (1 + np.exp(-log_odds)), effects["probability"])
    assert set(effects.loc[effects["origin"].notna(), "main_factor"]) == {"place"}
    assert effects[["place_rank", "time_rank", "carrier_rank"]].iloc[0].tolist() == [
        1,
        2,
        3,
    ]

    ranking = sorted(
        collect_rows(explanations.rank_factors(planted_model, planted_flights))
    )
    assert [row[:3] for row in ranking[:2]] == [
        (1, "origin", "place"),
        (2, "hour", "time"),
    ]


def test_queries_train_on_history_and_evaluate_on_holdout_years(spark, tmp_path):
    def make_flights(year: int, **delay_pcts: int) -> list[dict]:
        pairs = (
            (origin, n < pct) for origin, pct in delay_pcts.items() for n in range(100)
        )
        return [
            make_flight(year=year, origin=origin, arrdelay=30 * delayed)
            for origin, delayed in pairs
        ]

    train_rows = [
        row | {"month": m}
        for row in make_flights(2006, AAA=10, BBB=70)
        for m in range(1, 13)
    ]
    data_dir = write_tables(
        tmp_path, {"flights": train_rows + make_flights(2007, AAA=90, BBB=20)}
    )
    low_bin, high_bin = sorted(
        collect_rows(queries.delay_risk_calibration(spark, data_dir))
    )
    assert (low_bin[1], low_bin[3], high_bin[1], high_bin[3]) == (100, 0.9, 100, 0.2)
    assert low_bin[2] < 0.25 and high_bin[2] > 0.55

    ranking = sorted(collect_rows(queries.delay_factor_ranking(spark, data_dir)))
    assert ranking[0][:3] == (1, "origin", "place") and len(ranking) == 6
    effects = queries.explain_delay_predictions(spark, data_dir).toArrow().to_pandas()
    assert len(effects) == 200 and set(effects["main_factor"]) == {"place"}
    mean_probs = effects.groupby("origin")["probability"].mean().tolist()
    assert mean_probs == pytest.approx([low_bin[2], high_bin[2]], abs=1e-4)
    assert effects["origin_effect"].abs().mean() == pytest.approx(
        ranking[0][3], abs=1e-3
    )


def test_rare_level_weights_grow_smoothly_with_frequency(
    spark, planted_flights, tmp_path
):
    delayed_flight = make_flight(crsdeptime=600, arrdelay=30)
    rare_rows = [
        delayed_flight | {"origin": str(n)} for n in (1, 19, 20) for _ in range(n)
    ]
    model = risk.train(
        planted_flights.union(records_to_df(spark, rare_rows)),
        risk.DELAY,
        str(tmp_path),
    )
    weights = dict(
        collect_rows(model.weights.where("factor = 'origin'").select("level", "weight"))
    )
    assert 0 < weights["19"] - weights["1"]
    assert 0 < weights["20"] - weights["19"] < 0.03


def test_unconverged_model_is_not_saved(planted_flights, tmp_path):
    with pytest.raises(ArithmeticError, match="did not converge"):
        risk.train(planted_flights, risk.DELAY, str(tmp_path / "model"), max_steps=2)
    assert not (tmp_path / "model").exists()


def test_duplicate_rows_do_not_dominate_model(spark, planted_flights, tmp_path):
    full_year_df = planted_flights.selectExpr(
        "* EXCEPT (month)", "explode(sequence(1L, 12L)) AS month"
    )
    duplicates_df = records_to_df(
        spark, [make_flight(crsdeptime=600, arrdelay=30)] * 10_800
    )
    model = risk.train(
        full_year_df.unionByName(duplicates_df), risk.DELAY, str(tmp_path)
    )
    weights = {row[:2]: row[-1] for row in collect_rows(model.weights)}
    assert weights["hour", "6"] < weights["hour", "18"]
    assert weights["origin", "AAA"] < weights["origin", "B=B"]


def test_model_trained_on_single_class_returns_probabilities(spark, tmp_path):
    flights_df = records_to_df(spark, [make_flight()] * 49)
    model = risk.train(flights_df, risk.CANCELLATION, str(tmp_path))
    assert_same_rows(
        model.score(flights_df).select("probability").distinct(), [(0.01,)]
    )


def test_forecast_beats_historical_origin_baseline(spark, medium_dir):
    historical_rates = dict(
        fetch_duckdb_rows(
            medium_dir,
            """SELECT origin, avg(delayed::INT) FROM (${dated_flights})
            WHERE arrived AND origin IS NOT NULL AND year < 2007
            GROUP BY origin HAVING count(*) >= 100""",
        )
    )
    forecasts = (
        queries.forecast_monthly_delay_rate(spark, medium_dir).toArrow().to_pandas()
    )
    assert forecasts["origin"].value_counts().to_dict() == dict.fromkeys(
        historical_rates, 12
    )
    assert forecasts["forecast_rate"].between(0, 1).all()

    def weighted_sse(rate: pd.Series) -> float:
        return (forecasts["flights"] * (rate - forecasts["actual_rate"]) ** 2).sum()

    assert weighted_sse(forecasts["forecast_rate"]) < weighted_sse(
        forecasts["origin"].map(historical_rates)
    )


def test_forecast_reports_target_year_actuals_without_leakage(spark, odd_dir):
    flights_df = read_flights(spark, odd_dir)
    forecasts = collect_rows(forecast.monthly_delay_forecast(flights_df, 2007))
    history_only_df = forecast.monthly_delay_forecast(
        flights_df.where("year < 2007"), 2007
    )
    assert_same_rows(
        history_only_df, [(*row[:2], 0, None, row[4]) for row in forecasts]
    )

    observed = fetch_duckdb_rows(
        odd_dir,
        """SELECT origin, month_start, count(*), avg(delayed::INT) FROM (${dated_flights})
        WHERE arrived AND year = 2007 GROUP BY ALL""",
    )
    origins = {row[0] for row in forecasts}
    months_with_flights = [row[:4] for row in forecasts if row[2]]
    assert months_with_flights
    assert_same_rows(
        months_with_flights, [row for row in observed if row[0] in origins]
    )
