"""Validate swap, swaption, cap and floor pricing against closed forms and reference results."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from tenorlake.analytics.swap_pricing import value_standard_instruments
from tenorlake.plans import derivatives
from tenorlake.session import create_small_df
from tests.support import assert_same_rows, day, make_input_df, to_records

CONVENTION_COLUMNS = "curve_type string, day_count string, fixed_frequency string"


def test_flat_curve_valuations_match_closed_forms(spark):
    rate = 0.041
    labels = {"govt_curve": "C", "curve_type": "K", "quote_type": "MID"}
    points = [("1Y", rate), ("10Y", rate)]
    swaps_df = make_input_df(
        spark, "swap_rates", "tenor rate", points, date=day(10), **labels
    )
    vol_quotes = [(day(2), "70"), (day(9), "90"), (day(11), "500")]
    node = {
        "govt_curve": "C",
        "vol_type": "NORMAL",
        "strike": "ATM",
        "expiry": "5Y",
        "tenor": "2Y",
    }
    vols_df = make_input_df(
        spark, "swaption_vols", "date volatility", vol_quotes, **node
    )
    conventions_df = create_small_df(
        spark, [("K", "30/360", "Annual")], CONVENTION_COLUMNS
    )
    valuations = {
        (r.expiry, r.tenor): r
        for r in value_standard_instruments(swaps_df, vols_df, conventions_df).collect()
    }

    def annuity(flat_rate, start, years):
        return sum((1 + flat_rate) ** -(start + k) for k in range(1, years + 1))

    def price_swap(flat_rate):
        return 100 * annuity(flat_rate, 0, 5) * (flat_rate - 0.04)

    swap = valuations[None, "5Y"]
    option = valuations["5Y", "2Y"]
    assert len(valuations) == 5
    assert (swap.forward_rate, swap.strike) == pytest.approx((rate, 0.04))
    assert (swap.delta, swap.vega) == (1, 0)
    assert swap.present_value == pytest.approx(price_swap(rate))
    assert swap.dv01 == pytest.approx(price_swap(rate + 1e-4) - price_swap(rate))
    assert valuations[None, "10Y"].hedge_ratio == pytest.approx(1, abs=0.01)
    assert valuations[None, "30Y"].is_extrapolated and not swap.is_extrapolated

    stddev = 0.009 * math.sqrt(5)
    normal = NormalDist()
    z = 0.001 / stddev
    premium = (
        100 * annuity(rate, 5, 2) * (0.001 * normal.cdf(z) + stddev * normal.pdf(z))
    )
    assert (option.vol_date, option.normal_vol_bp) == (day(9), 90)
    assert (option.present_value, option.delta) == pytest.approx(
        (premium, normal.cdf(z))
    )


def test_swap_curves_reprice_input_quotes(spark, sample):
    quotes = sample.rows("""
        SELECT govt_curve, curve_type, date, tenor, arg_max(rate, (_loaded_at, rate)) AS rate
        FROM swap_rates WHERE quote_type = 'MID' AND isfinite(rate) GROUP BY ALL
    """)
    rates = {tuple(row.values())[:4]: row["rate"] for row in quotes}
    valuations = to_records(derivatives.swap_swaption_valuation(spark, sample.path))
    repriced = [
        (row["forward_rate"], rates[key])
        for row in valuations
        if row["instrument"] == "SWAP"
        and (key := (row["govt_curve"], row["curve_type"], row["date"], row["tenor"]))
        in rates
    ]
    assert len(repriced) > 1000
    assert np.allclose(*zip(*repriced, strict=True), rtol=0, atol=1e-12)
    assert all(row["dv01"] > 0 for row in valuations)
    assert all(
        row["present_value"] > 0
        for row in valuations
        if row["instrument"] == "SWAPTION"
    )


def test_swaptions_use_volatility_interpolated_from_smile(spark):
    labels = {
        "govt_curve": "C",
        "curve_type": "UNLISTED",
        "quote_type": "MID",
        "date": day(10),
    }
    swaps_df = make_input_df(
        spark, "swap_rates", "tenor rate", [("5Y", 0.041)], **labels
    )
    quotes = [
        ("2Y", "7Y", "NORMAL", "ATM-25", "100"),
        ("2Y", "7Y", "NORMAL", "ATM", "80"),
        ("2Y", "7Y", "LOGNORMAL", "ATM", "0.9"),
        ("1Y", "3Y", "NORMAL", "0.03", "50"),
        ("1Y", "3Y", "NORMAL", "0.05", "70"),
        ("1Y", "1Y", "LOGNORMAL", "ATM", "0.2"),
        ("1Y", "2Y", "LOGNORMAL", "-0.01", "0.2"),
        ("1Y", "900Y", "NORMAL", "ATM", "80"),
    ]
    columns = "expiry tenor vol_type strike volatility"
    vols_df = make_input_df(
        spark, "swaption_vols", columns, quotes, govt_curve="C", date=day(9)
    )
    conventions_df = create_small_df(spark, [], CONVENTION_COLUMNS)
    valuations = value_standard_instruments(swaps_df, vols_df, conventions_df).collect()
    options = {
        row.tenor: (row.status, row.normal_vol_bp) for row in valuations if row.expiry
    }
    # The strike of 4% lies 10 basis points below the forward rate.
    assert options == {
        "7Y": ("VALUED", pytest.approx(88)),
        "3Y": ("VALUED", pytest.approx(60)),
        "1Y": ("VALUED", pytest.approx(82, abs=0.2)),
        "2Y": ("NO_VOLATILITY", None),
        "900Y": ("NO_DISCOUNTING", None),
    }
    assert all(row.is_convention_assumed for row in valuations)


def test_swap_curves_join_all_nodes_of_latest_vol_surface(spark, sample):
    expected = sample.rows(r"""
        WITH cells AS (
          SELECT DISTINCT govt_curve, date AS vol_date, expiry, tenor FROM swaption_vols
          WHERE vol_type IN ('NORMAL', 'LOGNORMAL') AND date IS NOT NULL
            AND TRY_CAST(volatility AS DOUBLE) BETWEEN 1e-99 AND 1e99
            AND regexp_full_match(expiry || tenor || strike, '(\d+[MY]){2}(ATM([+-]\d+)?|[-.\d]+)')
        )
        SELECT govt_curve, curve_type, date, expiry, tenor
        FROM (
          SELECT DISTINCT govt_curve, curve_type, date, (
            SELECT max(vol_date) FROM cells c WHERE c.govt_curve = s.govt_curve AND vol_date <= date
          ) AS vol_date
          FROM swap_rates s WHERE quote_type = 'MID' AND isfinite(rate) AND curve_type IS NOT NULL
            AND regexp_full_match(s.tenor, '\d+[MY]')
        ) JOIN cells USING (govt_curve, vol_date)
    """)
    result = derivatives.swap_swaption_valuation(spark, sample.path)
    assert_same_rows(
        result.filter("instrument = 'SWAPTION'").select(*expected[0]), expected
    )


def reference_cap_valuation(quote, bump=0.0, extra_volatility=0):
    """Return the Bachelier price and swap value of a cap or floor, summed over quarterly periods.

    Return (None, None) if any bootstrapped discount factor is non-positive.
    """
    price = 0.0
    swap_value = 0.0
    discount_factors = []
    normal = NormalDist()
    sign = 1 if quote["instrument_type"] == "CAP" else -1
    for k in range(1, 4 * int(quote["tenor"][:-1]) + 1):
        coupon = (float(np.interp(k / 4, quote["years"], quote["rates"])) + bump) / 4
        discount_factors.append((1 - coupon * sum(discount_factors)) / (1 + coupon))
        if discount_factors[-1] <= 0:
            return None, None
        if k > 1:
            moneyness = (
                4 * (discount_factors[-2] / discount_factors[-1] - 1) - quote["strike"]
            )
            stddev = (
                (quote["volatility"] + extra_volatility) / 1e4 * math.sqrt((k - 1) / 4)
            )
            z = sign * moneyness / stddev
            price += (
                25 * discount_factors[-1] * stddev * (z * normal.cdf(z) + normal.pdf(z))
            )
            swap_value += 25 * discount_factors[-1] * moneyness
    return price, swap_value


def test_caps_and_floors_match_reference_valuation(spark, data):
    expected = data.rows(r"""
        FROM (
          SELECT govt_curve, curve_type, date, tenor, strike, instrument_type,
            arg_max(volatility, (_loaded_at, volatility)) AS volatility
          FROM capfloor_vols
          WHERE govt_curve || curve_type || date IS NOT NULL AND isfinite(strike + volatility)
            AND volatility > 0 AND instrument_type IN ('CAP', 'FLOOR')
            AND regexp_full_match(tenor, '[1-9]\d?Y')
          GROUP BY ALL
        ) LEFT JOIN (
          SELECT govt_curve, curve_type, date, list(years ORDER BY years) AS years,
            list(rate ORDER BY years) AS rates
          FROM (
            SELECT govt_curve, curve_type, date, arg_max(rate, (_loaded_at, rate)) AS rate,
              tenor[:-2]::DOUBLE / if(tenor LIKE '%M', 12, 1) AS years
            FROM swap_rates
            WHERE quote_type = 'MID' AND isfinite(rate) AND regexp_full_match(tenor, '[1-9]\d*[MY]')
            GROUP BY ALL
          ) GROUP BY ALL
        ) USING (govt_curve, curve_type, date)
    """)
    for quote in expected:
        price, swap_value = (
            reference_cap_valuation(quote) if quote["years"] else (None, None)
        )
        quote.update(price=price, swap_value=swap_value, dv01=None, vega=None)
        if price is not None:
            bumped_price, _ = reference_cap_valuation(quote, bump=1e-4)
            quote["dv01"] = None if bumped_price is None else bumped_price - price
            quote["vega"] = (
                reference_cap_valuation(quote, extra_volatility=1)[0] - price
            )
        del quote["years"], quote["rates"]
    assert {quote["price"] is None for quote in expected} == {True, False}
    assert_same_rows(
        derivatives.capfloor_valuation(spark, data.path), expected, tolerance=1e-8
    )
