"""Volatility regimes of each curve, from a two-state hidden Markov model (Hamilton 1989).

Daily yield changes are normal with mean zero and a standard deviation that depends on the state.
The model is fitted by expectation-maximization (EM), vectorized over a batch of curves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.histories import (
    history_window,
    collect_sorted_arrays,
    change,
    get_yield_history,
)
from tenorlake.functions.rates import to_basis_points
from tenorlake.operators.vectorized import RaggedArray, apply_kernel

ITERATIONS = 40
# Initial parameters, low-volatility state first. Sigmas are relative to the RMS change.
INITIAL_SIGMAS = (0.7, 1.6)
INITIAL_STAY_PROBABILITIES = (0.98, 0.95)
# Without a floor, a state's variance could collapse to zero by fitting only zero-change days.
MIN_SIGMA = 0.0100001

_MIN_PROBABILITY = 1e-6
_MAX_LOG_ODDS = 600


def classify_regimes(
    yields_df: DataFrame, tenor: str = "10Y", min_changes: int = 250
) -> DataFrame:
    """Return each daily change with its high-volatility probability, regime and curve parameters.

    Probabilities are smoothed over the curve's full history, so they depend on later dates too.
    """
    changes_df = (
        get_yield_history(yields_df, [tenor])
        .withColumn(
            "change_bp", to_basis_points(change("yield", history_window("curve_type")))
        )
        .filter(F.isnotnull("change_bp"))
    )
    histories_df = collect_sorted_arrays(
        changes_df, ["curve_type"], "date", "change_bp"
    ).filter((F.size("date") >= min_changes) & F.exists("change_bp", lambda x: x != 0))
    param_cols = ["sigma_low", "sigma_high", "stay_low", "stay_high"]
    fitted_df = apply_kernel(
        histories_df,
        _fit,
        ["change_bp"],
        ", ".join(
            ["prob_high array<double>", *(f"{name} double" for name in param_cols)]
        ),
        keep=["curve_type", "date", "change_bp"],
        rows_per_call=256,
    )
    exploded_cols = F.inline(F.arrays_zip("date", "change_bp", "prob_high"))
    regime = F.when(F.col("prob_high") > 0.5, "HIGH").otherwise("LOW").alias("regime")
    return fitted_df.select("curve_type", exploded_cols, *param_cols).select(
        "curve_type", "date", "change_bp", "prob_high", regime, *param_cols
    )


def _fit(changes: RaggedArray) -> tuple[RaggedArray | np.ndarray, ...]:
    """Fit a batch of curves. Data has shape (..., time, curve) and parameters (state, curve)."""
    mask = changes.mask.T
    sq_changes = np.ascontiguousarray(changes.padded().T ** 2)
    scale = np.sqrt(sq_changes.sum(axis=0) / changes.lengths)
    sigmas = np.outer(INITIAL_SIGMAS, scale)
    stay_probs = np.outer(INITIAL_STAY_PROBABILITIES, np.ones_like(scale))

    for _ in range(ITERATIONS):
        prob_high, self_transitions = _smooth_state_probabilities(
            sq_changes, mask, sigmas, stay_probs
        )
        state_probs = np.stack([1 - prob_high, prob_high]) * mask + np.finfo(float).tiny
        variances = (state_probs * sq_changes).sum(axis=1) / state_probs.sum(axis=1)
        new_stay_probs = (self_transitions * mask[1:]).sum(axis=1) / (
            state_probs[:, :-1] * mask[1:]
        ).sum(axis=1)
        state_order = np.argsort(variances, axis=0, kind="stable")
        sigmas = np.maximum(np.sqrt(np.sort(variances, axis=0)), MIN_SIGMA * scale)
        stay_probs = np.take_along_axis(new_stay_probs, state_order, 0).clip(
            _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
        )

    prob_high, _ = _smooth_state_probabilities(sq_changes, mask, sigmas, stay_probs)
    return RaggedArray(prob_high.T[changes.mask], changes.lengths), *sigmas, *stay_probs


def _smooth_state_probabilities(
    sq_changes: np.ndarray, mask: np.ndarray, sigmas: np.ndarray, stay_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return smoothed daily probabilities of the high state and of each self-transition."""
    (sigma_low, sigma_high), (stay_low, stay_high) = sigmas, stay_probs
    log_ratios = (
        np.log(sigma_low / sigma_high)
        + sq_changes * (sigma_low**-2 - sigma_high**-2) / 2
    )
    likelihood_ratios = np.exp(np.minimum(log_ratios, _MAX_LOG_ODDS) * mask)

    low_to_high = 1 - stay_low
    persistence = stay_low + stay_high - 1
    filtered = np.empty_like(likelihood_ratios)
    prior = 0.5
    for t, ratio in enumerate(likelihood_ratios):
        weight = prior * ratio
        filtered[t] = posterior = weight / (weight + (1 - prior))
        prior = low_to_high + persistence * posterior

    predicted = low_to_high + persistence * filtered
    high_given_next_high = filtered * stay_high / predicted
    high_given_next_low = filtered * (1 - stay_high) / (1 - predicted)
    smoother_gain = high_given_next_high - high_given_next_low
    prob_high = filtered.copy()
    for t in range(len(prob_high) - 2, -1, -1):
        prob_high[t] = high_given_next_low[t] + smoother_gain[t] * prob_high[t + 1]

    prob_high = prob_high.clip(0, 1)
    self_transitions = [
        (1 - high_given_next_low[:-1]) * (1 - prob_high[1:]),
        high_given_next_high[:-1] * prob_high[1:],
    ]
    return prob_high, np.stack(self_transitions)
