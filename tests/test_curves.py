"""Tests for curve models against simple single-curve reference implementations."""

import math
from datetime import date

import numpy as np
import pytest

from tenorlake.analytics import term_premium
from tenorlake.analytics.curves import bootstrap_curves, build_daily_curves
from tests.awkward import TENOR_YEARS
from tests.support import day, make_input_df, to_sorted_tuples

CURVES_SQL = """
    SELECT curve_type, date, list(years ORDER BY years) AS years,
      list(yield ORDER BY years) AS yields
    FROM curve_points GROUP BY ALL
"""


def iter_curves(data, min_points=1):
    for row in data.rows(CURVES_SQL):
        years = np.array(row.pop("years"))
        yields = np.array(row.pop("yields"))
        if len(years) >= min_points:
            yield row, years, yields


def design_matrix(years, *taus):
    slopes = [(1 - np.exp(-years / tau)) / (years / tau) for tau in taus]
    curvatures = [
        slope - np.exp(-years / tau) for slope, tau in zip(slopes, taus, strict=True)
    ]
    return np.column_stack([np.ones_like(years), slopes[0], *curvatures])


def least_squares_fit(years, yields, *taus):
    betas = np.linalg.lstsq(design_matrix(years, *taus), yields)[0]
    return betas, math.sqrt(
        np.mean((design_matrix(years, *taus) @ betas - yields) ** 2)
    )


def natural_spline(years, yields, eval_points):
    """Evaluate the spline as a linear term plus cubic radial basis functions, unlike the library."""
    if len(years) == 1:
        return np.full(len(eval_points), yields[0])
    scale = years[-1]
    knots = years / scale
    eval_points = np.clip(eval_points, years[0], years[-1]) / scale
    linear_basis = np.column_stack([np.ones_like(knots), knots])
    system = np.block(
        [
            [np.abs(knots[:, None] - knots) ** 3, linear_basis],
            [linear_basis.T, np.zeros((2, 2))],
        ]
    )
    weights = np.linalg.solve(system, np.append(yields, [0, 0]))
    return (
        np.column_stack(
            [
                np.abs(eval_points[:, None] - knots) ** 3,
                np.ones_like(eval_points),
                eval_points,
            ]
        )
        @ weights
    )


def test_spot_and_forward_rates_equal_par_rate_for_flat_curve(spark):
    rows = [("3M", 0.05), ("10Y", 0.05)]
    points = make_input_df(
        spark, "treasury_yields", "tenor yield", rows, curve_type="C", date=day(2)
    )
    for row in bootstrap_curves(build_daily_curves(points), [0.5, 7, 30]).collect():
        assert (row.spot_rate, row.forward_rate) == pytest.approx((0.05, 0.05))
    with pytest.raises(ValueError, match="half a year"):
        bootstrap_curves(build_daily_curves(points), [0.75])


def test_convexity_matches_closed_form():
    t = np.array(list(TENOR_YEARS.values()))
    reversion_speed = 0.7308
    slope = (
        1 / (2 * reversion_speed**2)
        - (1 - np.exp(-reversion_speed * t)) / (reversion_speed**3 * t)
        + (1 - np.exp(-2 * reversion_speed * t)) / (4 * reversion_speed**3 * t)
    )
    assert np.allclose(
        term_premium.convexity_per_variance(t)[:, :2].T, [t**2 / 6, slope]
    )
