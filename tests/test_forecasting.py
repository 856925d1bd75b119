"""Validate fitted models against reference likelihoods and predictions against holdout data."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenorlake.forecasting import direction, garch, nowcast, returns
from tenorlake.forecasting.linear import LinearModel
from tenorlake.plans import forecasts
from tenorlake.sources.inputs import read_input
from tests.support import assert_same_rows, make_input_df, weekdays


def garch_likelihood(changes, omega, alpha, beta):
    variance = np.mean(np.square(changes))
    log_likelihood = 0.0
    for change in changes:
        log_likelihood -= (math.log(2 * math.pi * variance) + change**2 / variance) / 2
        variance = omega + alpha * change**2 + beta * variance
    return log_likelihood, math.sqrt(variance)


def test_garch_likelihood_matches_reference_and_beats_grid_search(spark, data):
    histories = data.rows("""
        SELECT series_id, list(value ORDER BY date) AS levels FROM latest_market
        GROUP BY ALL HAVING count(*) > 250 AND min(value) < max(value)
    """)
    fits = {
        fit.series_id: fit
        for fit in forecasts.garch_volatility(spark, data.path).collect()
    }
    assert len(fits) == len(histories) > 0
    for history in histories:
        fit, changes = fits[history["series_id"]], np.diff(history["levels"]).tolist()
        variance = np.mean(np.square(changes))
        grid_likelihoods = [
            garch_likelihood(
                changes, variance * (1 - persistence), alpha, persistence - alpha
            )[0]
            for alpha in (0.02, 0.05, 0.1, 0.15)
            for persistence in (0.8, 0.9, 0.95, 0.98)
        ]
        assert fit.change_count == len(changes)
        assert (
            fit.omega > 0 and min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta < 1
        )
        expected = garch_likelihood(changes, fit.omega, fit.alpha, fit.beta)
        assert (fit.log_likelihood, fit.next_vol) == pytest.approx(expected, rel=1e-9)
        assert fit.log_likelihood >= max(grid_likelihoods) - 1e-6


def test_garch_recovers_parameters_from_simulated_data(spark):
    rng = np.random.default_rng(1)
    level = 0.0
    variance = 1.0
    rows = []
    for obs_date in weekdays(date(1990, 1, 1), 8000):
        shock = rng.normal(0, math.sqrt(variance))
        level = level + shock
        variance = 0.15 + 0.25 * shock**2 + 0.6 * variance
        rows.append((obs_date, level))
    market_df = make_input_df(spark, "market_data", "date value", rows, series_id="S")
    (fit,) = garch.fit_garch(market_df).collect()
    assert (fit.omega, fit.alpha, fit.beta) == pytest.approx(
        (0.15, 0.25, 0.6), abs=0.04
    )


def forward_backward(changes, sigmas, stay_probs):
    sigmas = np.array(sigmas)
    transitions = np.array(
        [[stay_probs[0], 1 - stay_probs[0]], [1 - stay_probs[1], stay_probs[1]]]
    )
    densities = np.exp(-(changes[:, None] ** 2) / (2 * sigmas**2)) / sigmas
    forward = []
    prior = np.array([0.5, 0.5])
    log_likelihood = 0.0
    for density in densities:
        log_likelihood += math.log(prior @ density)
        forward.append(prior * density / (prior @ density))
        prior = forward[-1] @ transitions
    backward = [np.ones(2)]
    for density in densities[:0:-1]:
        unnormalized = transitions @ (density * backward[-1])
        backward.append(unnormalized / unnormalized.sum())
    joint = np.array(forward) * backward[::-1]
    return log_likelihood, joint[:, 1] / joint.sum(axis=1)


def test_regime_probabilities_match_forward_backward_reference(spark, data):
    result = forecasts.yield_regime_model(spark, data.path).toArrow()
    expected = data.rows("""
        SELECT * FROM (
          SELECT curve_type, date,
            round(1e4 * (yield - lag(yield) OVER (PARTITION BY curve_type ORDER BY date)), 6)
              AS change_bp
          FROM latest_yields WHERE tenor = '10Y' QUALIFY change_bp IS NOT NULL
        ) QUALIFY count(*) OVER (PARTITION BY curve_type) >= 250
    """)
    assert expected
    assert_same_rows(result.select(["curve_type", "date", "change_bp"]), expected)
    for _, curve_pdf in result.to_pandas().sort_values("date").groupby("curve_type"):
        changes = curve_pdf.change_bp.to_numpy()
        fit = curve_pdf.iloc[0]
        rms = math.sqrt(np.mean(changes**2))
        sigmas = (fit.sigma_low, fit.sigma_high)
        stay_probs = (fit.stay_low, fit.stay_high)
        log_likelihood, expected_prob_high = forward_backward(
            changes, sigmas, stay_probs
        )
        assert rms / 100 <= fit.sigma_low <= fit.sigma_high
        initial_log_likelihood, _ = forward_backward(
            changes, (0.7 * rms, 1.6 * rms), (0.98, 0.95)
        )
        assert log_likelihood > initial_log_likelihood
        assert np.allclose(curve_pdf.prob_high, expected_prob_high, rtol=0, atol=1e-7)
        assert ((curve_pdf.regime == "HIGH") == (curve_pdf.prob_high > 0.5)).all()


def test_direction_classifier_beats_baseline_on_holdout(spark, sample, lake):
    result = forecasts.yield_direction_classifier(
        spark, sample.path, lake_dir=lake.root
    )
    expected = sample.rows("""
        SELECT curve_type, tenor, date, lead(yield, 5) OVER w > yield AS went_up FROM latest_yields
        WINDOW w AS (PARTITION BY curve_type, tenor ORDER BY date)
        QUALIFY row_number() OVER w > 60 AND went_up IS NOT NULL AND date >= DATE '2024-07-01'
    """)
    assert_same_rows(result.drop("prob_up", "predicted_up"), expected)

    pdf = result.toPandas()
    metrics = lake.read(direction.METRICS_TABLE).first()
    pos_probs = pdf.prob_up[pdf.went_up].to_numpy()
    neg_probs = pdf.prob_up[~pdf.went_up].to_numpy()
    assert metrics.roc_area == pytest.approx(
        (pos_probs[:, None] > neg_probs).mean(), abs=1e-3
    )
    assert metrics.roc_area > 0.6
    assert metrics.accuracy > metrics.majority_accuracy
    assert set(LinearModel.load(lake, direction.MODEL_TABLE).weights) == set(
        direction.FEATURES
    )


def test_return_quintiles_are_exact_and_top_outperforms_bottom(spark, sample, lake):
    result = forecasts.forward_return_ranking(spark, sample.path, lake_dir=lake.root)
    expected = sample.rows("""
        SELECT series_id, date, ln(lead(value, 20) OVER w / value) AS forward_return
        FROM latest_market WHERE value > 0 WINDOW w AS (PARTITION BY series_id ORDER BY date)
        QUALIFY row_number() OVER w > 60 AND forward_return IS NOT NULL
          AND date >= DATE '2024-07-01'
    """)
    assert_same_rows(result.drop("predicted_return", "quintile"), expected)

    pdf = result.toPandas().sort_values(["predicted_return", "series_id"])
    by_day = pdf.groupby("date")
    assert (
        pdf.quintile == 1 + 5 * by_day.cumcount() // by_day.date.transform("size")
    ).all()
    medians = pdf.groupby("quintile").forward_return.median()
    assert medians[5] > medians[1]
    metrics = lake.read(returns.QUALITY).first()
    assert metrics.mean_absolute_error < metrics.zero_mean_absolute_error


def test_nowcast_beats_naive_baseline_and_is_deterministic(spark, sample):
    result = forecasts.economic_nowcast(spark, sample.path).toArrow()
    expected = sample.rows("""
        SELECT *, lag(actual) OVER w AS naive
        FROM (
          SELECT series_id, observation_date, min(realtime_start) AS release_date,
            arg_min(value, realtime_start) AS actual
          FROM vintages GROUP BY ALL
        ) WINDOW w AS (PARTITION BY series_id ORDER BY observation_date)
        QUALIFY lag(release_date) OVER w < release_date AND release_date >= DATE '2024-01-01'
    """)
    assert_same_rows(result.drop_columns("nowcast"), expected)
    pdf = result.to_pandas()
    mae = pdf[["nowcast", "naive"]].sub(pdf.actual, axis=0).abs().mean()
    assert mae.nowcast < 0.95 * mae.naive
    assert_same_rows(
        forecasts.economic_nowcast(spark, sample.path), result, tolerance=0
    )


def test_features_have_no_lookahead_bias(spark, awkward):
    as_of_date = date(2024, 4, 5)

    def build_features(future_scale):
        def read_perturbed(name, date_col, value_col, cutoff_date):
            df = read_input(spark, awkward.path, name)
            scale = F.when(F.col(date_col) >= cutoff_date, future_scale).otherwise(1)
            return df.withColumn(value_col, F.col(value_col) * scale)

        next_date = as_of_date.replace(day=6)
        yields = read_perturbed("treasury_yields", "date", "yield", next_date)
        market = read_perturbed("market_data", "date", "value", next_date)
        economic = read_perturbed(
            "economic_indicators", "realtime_start", "value", as_of_date
        )
        as_of_filter = F.col("date") <= as_of_date
        return [
            direction.build_examples(yields, market, economic)
            .where(as_of_filter)
            .drop("went_up"),
            returns.build_examples(market).where(as_of_filter).drop("forward_return"),
            nowcast.build_examples(economic)
            .where(F.col("release_date") <= as_of_date)
            .drop("actual"),
        ]

    for baseline_df, perturbed_df in zip(
        build_features(1), build_features(3), strict=True
    ):
        expected = baseline_df.toArrow()
        assert expected.num_rows
        assert_same_rows(perturbed_df, expected)
