"""A GARCH(1,1) model (Bollerslev 1986) of every market series' daily changes.

The variance recursion is sequential in time but independent between series, so each time step
is vectorized over a batch of series and several candidate parameter sets per series.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.histories import collect_sorted_arrays, get_market_history
from tenorlake.operators.descent import minimize_in_box
from tenorlake.operators.vectorized import RaggedArray, apply_kernel

# Optimize over log omega (relative to the mean squared change), alpha + beta, and alpha's share
# of that sum, because this parameterization reduces the model's constraints to box bounds.
_PARAMETER_BOUNDS = ((math.log(1e-6), math.log(10)), (0, 0.9999), (0, 1))
_INITIAL_GUESSES = np.array(
    [
        (math.log(1 - persistence), persistence, alpha / persistence)
        for alpha in (0.02, 0.05, 0.1, 0.15)
        for persistence in (0.8, 0.9, 0.95, 0.98)
    ]
)


def fit_garch(market_df: DataFrame, min_changes: int = 250) -> DataFrame:
    """Estimate ``omega``, ``alpha`` and ``beta`` per series and forecast next-day volatility.

    Uses maximum likelihood, with the variance initialized to the mean squared change. Constant
    series are excluded.
    """
    histories_df = (
        collect_sorted_arrays(
            get_market_history(market_df), ["series_id"], "date", "value"
        )
        .withColumn("change_count", F.size("value").cast("long") - 1)
        .filter(F.col("change_count") >= min_changes)
        .filter(F.array_min("value") < F.array_max("value"))
    )
    return apply_kernel(
        histories_df,
        _fit,
        ["value"],
        "omega double, alpha double, beta double, log_likelihood double, next_vol double",
        keep=["series_id", "change_count"],
        rows_per_call=64,
    )


def _fit(levels: RaggedArray) -> tuple[np.ndarray, ...]:
    """Fit a batch of series. Time-indexed arrays have shape (time, series, ...)."""
    change_counts = levels.lengths - 1
    mask = levels.mask[:, 1:].T[..., None].copy()
    sq_changes = np.ascontiguousarray(np.diff(levels.padded()).T[..., None] ** 2 * mask)
    scale = sq_changes.sum(axis=0)[:, 0] / change_counts
    sq_changes /= scale[:, None]

    def loss(indices: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        variance = _compute_conditional_variances(sq_changes[:, indices], candidates)[
            :-1
        ]
        terms = np.log(variance) + sq_changes[:, indices] / variance
        return (terms * mask[:, indices]).sum(axis=0) / 2

    def derivatives(
        indices: np.ndarray, params: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and the Fisher information matrix."""
        sq_change = sq_changes[:, indices]
        variance = _compute_conditional_variances(
            sq_changes[:, indices], params[:, None]
        )[:-1]
        omega, _, beta = _unpack_parameters(params[:, None])
        persistence = params[:, 1:2]
        alpha_share = params[:, 2:]
        partials = np.broadcast_arrays(
            omega,
            alpha_share * sq_change + (1 - alpha_share) * variance,
            persistence * (sq_change - variance),
        )
        var_grad = _accumulate_with_decay(0, np.concatenate(partials, axis=2), beta)[
            :-1
        ]
        log_var_grad = (var_grad / variance * mask[:, indices]).transpose(1, 2, 0)
        residuals = (1 - sq_change / variance).transpose(1, 0, 2)
        return (log_var_grad @ residuals)[
            ..., 0
        ] / 2, log_var_grad @ log_var_grad.mT / 2

    all_indices = np.arange(len(change_counts))
    initial_losses = loss(
        all_indices,
        np.broadcast_to(
            _INITIAL_GUESSES, (len(change_counts), *_INITIAL_GUESSES.shape)
        ),
    )
    initial_params = _INITIAL_GUESSES[initial_losses.argmin(axis=1)]
    best_params = minimize_in_box(
        loss, derivatives, initial_params, _PARAMETER_BOUNDS, tolerance=1e-3
    )[:, None]

    omega, alpha, beta = _unpack_parameters(best_params[:, 0])
    log_likelihood = (
        -loss(all_indices, best_params)[:, 0]
        - change_counts * np.log(2 * math.pi * scale) / 2
    )
    next_variance = _compute_conditional_variances(sq_changes, best_params)[
        change_counts, all_indices, 0
    ]
    return omega * scale, alpha, beta, log_likelihood, np.sqrt(next_variance * scale)


def _unpack_parameters(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    log_omega, persistence, alpha_share = np.moveaxis(params, -1, 0)
    return np.exp(log_omega), persistence * alpha_share, persistence * (1 - alpha_share)


def _compute_conditional_variances(
    sq_changes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    omega, alpha, beta = _unpack_parameters(candidates)
    return _accumulate_with_decay(1, omega + alpha * sq_changes, beta)


def _accumulate_with_decay(
    initial: float, inputs: np.ndarray, decay: np.ndarray
) -> np.ndarray:
    """Evaluate the recurrence ``s[t + 1] = decay * s[t] + inputs[t]`` with ``s[0] = initial``."""
    states = np.empty((len(inputs) + 1, *inputs.shape[1:]))
    states[0], states[1:] = initial, inputs
    for previous, current in zip(states, states[1:], strict=False):
        current += decay * previous
    return states
