"""Small input tables that cover edge cases. All names and values are synthetic.

Each table starts as a plausible history and then has dirty data injected: duplicates, conflicts,
corrections, nulls in any column, NaN and infinities, unusual labels, outlier dates and one hot key.
"""

import math
import random
from datetime import date, datetime, time, timedelta

from tests.support import weekdays, write_tables

DAYS = weekdays(date(2023, 7, 3), 330)
TENOR_YEARS = {"1M": 1 / 12, "3M": 0.25, "6M": 0.5} | {
    f"{n}Y": n for n in (1, 2, 3, 5, 7, 10, 20, 30)
}
EDGE_CASE_TEXT = ["", " ", "30D", "O/N", "~é=%41", 'a,"b"\\', " padded ", "#x"]
EDGE_CASE_TEXT += ["two\nlines", "cr\r\nlf", "lone\r"]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, 0.0, -1.0]
EDGE_CASE_DATES = [
    date(1999, 12, 31),
    date(2000, 1, 1),
    date(2030, 12, 31),
    date(2031, 1, 1),
]
# Deliberately malformed provider values, followed by unusual but valid ones.
MALFORMED_VALUES = [
    ".",
    "",
    None,
    "NaN",
    "Infinity",
    "30D",
    "1,234.5",
    "1e999",
    "4.5\n",
    "٤",
    "0x10",
]
MALFORMED_VALUES += [" +4.5 ", "-.5", "5.", "1E-2"]
NON_NULL_COLUMNS = {"_loaded_at", "fetched_at"}


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    clean_tables = {
        "market_data": _market_rows(rng),
        "treasury_yields": _yield_rows(rng),
        "economic_indicators": _economic_rows(rng),
        "treasury_prices": _price_rows(rng),
        "treasury_futures": _futures_rows(rng),
        "swap_rates": _swap_rows(rng),
        "swaption_vols": _swaption_rows(rng),
        "trader_positions": _position_rows(rng),
    }
    tables = {
        name: _inject_dirty_rows(list(rows), rng) for name, rows in clean_tables.items()
    }
    tables["treasury_auctions"] = _inject_dirty_rows(
        list(_auction_rows()), rng, share=0.8
    )
    tables["treasury_yields"] += _edge_case_curve_rows()
    tables["series_feed"] = list(_feed(rng))
    tables["series_catalog"] = _catalog_rows()
    tables["reference_lines"] = _reference_lines()
    for rows in tables.values():
        rng.shuffle(rows)
    tables["capfloor_vols"] = _inject_dirty_rows(list(_cap_rows(rng)), rng)
    tables["repo_rates"] = _inject_dirty_rows(list(_repo_rows(rng)), rng)
    write_tables(output_dir, tables)


def _inject_dirty_rows(rows, rng, share=0.25):
    dirty_rows = []
    for row in rng.sample(rows, int(len(rows) * share)):
        copied = dict(
            row,
            _loaded_at=row["_loaded_at"] + timedelta(days=rng.choice([-1, 0, 0, 3])),
        )
        column = rng.choice([name for name in row if name not in NON_NULL_COLUMNS])
        dirty_rows.append(
            dict(copied, **{column: _pick_edge_case_value(column, row[column], rng)})
        )
    hot_row = rng.choice(rows)
    hot_key_duplicates = [
        dict(
            hot_row,
            _loaded_at=hot_row["_loaded_at"]
            + timedelta(microseconds=1_234_567 * (n % 50)),
        )
        for n in range(len(rows) // 2)
    ]
    return rows + dirty_rows + hot_key_duplicates


def _pick_edge_case_value(column, value, rng):
    choices = [None, value]
    if column == "volatility" and isinstance(value, str):
        choices += [rng.choice(MALFORMED_VALUES), "61.5"]
    elif isinstance(value, str):
        choices += [rng.choice(EDGE_CASE_TEXT), value.swapcase()]
    elif isinstance(value, float):
        choices += [
            rng.choice(EDGE_CASE_NUMBERS),
            round(value * 1.01, 4),
            round(value * 0.99, 4),
        ]
    elif isinstance(value, int):
        choices += [value + 1, 0]
    elif isinstance(value, date):
        choices += [rng.choice(EDGE_CASE_DATES), value - timedelta(1)]
    return rng.choice(choices)


def _evening_timestamp(day):
    return datetime.combine(day, time(21, 30))


def _random_walk(rng, value, step_stddev, count):
    for _ in range(count):
        value += rng.gauss(0, step_stddev)
        yield round(value, 4)


def _market_rows(rng):
    series = {
        "BENCH": ("RATE", "O/N", _random_walk(rng, 4, 0.03, 330)),
        "BILL": ("TREASURY", "3M", _random_walk(rng, 3, 0.05, 330)),
        "NOTE": (
            "TREASURY",
            "7Y",
            [2.1] * 90 + list(_random_walk(rng, 2.1, 0.05, 240)),
        ),
        "RAMP": ("SPREAD", None, [round(0.1 * n - 3, 1) for n in range(330)]),
        "FX": ("FX", "", _random_walk(rng, 1.2, 0.01, 30)),
    }
    for series_id, (asset_class, maturity, values) in series.items():
        for day, value in zip(DAYS, values, strict=False):
            if rng.random() > 0.04:
                yield {
                    "series_id": series_id,
                    "date": day,
                    "value": value,
                    "indicator": rng.choice(EDGE_CASE_TEXT),
                    "asset_class": asset_class,
                    "maturity": maturity,
                    "source": "ALPHA",
                    "_loaded_at": _evening_timestamp(day),
                }


def _curve_point(curve, day, tenor, value):
    return {
        "series_id": f"{curve}_{tenor}",
        "date": day,
        "tenor": tenor,
        "yield": value,
        "curve_type": curve,
        "source": "ALPHA",
        "_loaded_at": _evening_timestamp(day),
    }


def _yield_rows(rng):
    for curve, n_days in (("NORTH", 330), ("SOUTH", 70)):
        levels = _random_walk(rng, 0.04, 4e-4, n_days)
        slopes = _random_walk(rng, 0, 6e-4, n_days)
        for day, level, slope in zip(DAYS, levels, slopes, strict=False):
            for tenor, years in TENOR_YEARS.items():
                if rng.random() > 0.03:
                    value = level - slope * math.exp(-years / 3) + rng.gauss(0, 2e-4)
                    yield _curve_point(curve, day, tenor, round(value, 4))


def _edge_case_curve_rows():
    flat = [
        _curve_point("FLAT", day, tenor, 0.03)
        for day in DAYS[:65]
        for tenor in TENOR_YEARS
    ]
    sparse = [
        (0, "5Y", 0.02),
        (1, "2Y", 0.01),
        (1, "10Y", 0.03),
        (2, "12M", 0.025),
        (2, "1Y", 0.02),
        (2, "18M", 0.03),
        (2, "50Y", 0.04),
        (3, "0M", 0.02),
        (3, "5Y\n", 0.02),
        (4, "1Y", 0.01),
        (4, "30Y", 0.6),
    ]
    return flat + [
        _curve_point("SPARSE", DAYS[n], tenor, value) for n, tenor, value in sparse
    ]


def _economic_rows(rng):
    months = [
        date(year, month, 1) for year in (2022, 2023, 2024) for month in range(1, 13)
    ]
    leap_days = [date(2023, 2, 28), date(2024, 2, 28), date(2024, 2, 29)]
    calendars = [months] * 15 + [leap_days, [date(2017, 1, 1)], [date(2025, 1, 1)]]
    for series_index, observation_dates in enumerate(calendars):
        for day, value in zip(
            observation_dates, _random_walk(rng, 100, 1, 36), strict=False
        ):
            for lag_days in rng.sample([-3, 35, 36, 65, 95, 500], rng.randint(1, 4)):
                release_date = day + timedelta(lag_days)
                yield {
                    "series_id": f"ECON{series_index}",
                    "category": ("OUTPUT", "INFLATION", "LABOR_MARKET")[
                        series_index % 3
                    ],
                    "observation_date": day,
                    "value": round(value + rng.gauss(0, 0.2), 1),
                    "realtime_start": release_date,
                    "realtime_end": rng.choice([date.max, date.max, release_date]),
                    "unit": rng.choice(["INDEX", "HOURS"]),
                    "source": rng.choice(["ALPHA", "BETA, INC", "UNLISTED"]),
                    "frequency": "MONTHLY",
                    "_loaded_at": _evening_timestamp(release_date),
                }


def _auction_rows():
    conversion_factors = [
        {"contract_code": "TEN", "contract_month": month, "factor": factor}
        for month, factor in (
            ("Z23", 0.91),
            ("H24", 0.92),
            ("H24", 0.9),
            ("M24", None),
            (None, 1.0),
        )
    ]
    auctions = [
        ("N1", date(2023, 6, 20), date(2024, 8, 31), 0.045, "Note", "2-Year", None),
        (
            "N2",
            date(2023, 9, 20),
            date(2028, 2, 29),
            0.0,
            "NOTE",
            "2-Year",
            conversion_factors,
        ),
        (
            "N3",
            date(2023, 9, 20),
            date(2033, 5, 30),
            0.04,
            "Note",
            "10-Year",
            conversion_factors,
        ),
        (
            "N3",
            date(2023, 12, 9),
            date(2033, 5, 30),
            0.04,
            "Note",
            "9-Year 9-Month",
            [None],
        ),
        (
            "N4",
            date(2024, 1, 10),
            date(2033, 12, 31),
            0.035,
            "note",
            "10-Year",
            conversion_factors,
        ),
        ("B1", date(2023, 7, 5), date(2053, 8, 15), 0.05, "Bond", "30-Year", []),
        ("B2", date(2024, 10, 2), date(2039, 8, 15), math.nan, "Bond", "15-Year", []),
        ("Z1", date(2023, 7, 5), date(2024, 7, 5), None, "Bill", "52-Week", None),
        ("T1", date(2023, 7, 5), date(2033, 7, 15), 0.01, "TIPS", "10-Year", None),
    ]
    for cusip, auction_date, maturity_date, rate, security_type, term, factors in (
        auctions * 2
    ):
        yield {
            "cusip": cusip,
            "auction_date": auction_date,
            "issue_date": auction_date + timedelta(10),
            "maturity_date": maturity_date,
            "int_rate": rate,
            "high_investment_rate": 0.04 + auction_date.month / 1e4,
            "security_type": security_type,
            "security_term": term,
            "total_accepted_amt": 30_000_000_000 + auction_date.day,
            "govt_curve": "NORTH",
            "conversion_factors": factors,
            "_loaded_at": _evening_timestamp(auction_date),
        }


def _price_rows(rng):
    for cusip in ("N1", "N2", "N3", "N4", "B1", "B2", "Z1", "T1", "UNKNOWN"):
        for day, price in zip(DAYS, _random_walk(rng, 99, 0.1, 330), strict=True):
            if day.day > 27 or day.day % 5 == 0:
                yield {
                    "cusip": cusip,
                    "date": day,
                    "price_clean": (
                        price if rng.random() > 0.02 else rng.choice([0.01, 900.0])
                    ),
                    "bid": price - rng.choice([0.05, 0.05, -0.2]),
                    "ask": price + 0.05,
                    "volume": rng.randint(0, 900),
                    "_loaded_at": _evening_timestamp(day),
                }
    # This timestamp falls in the daylight saving gap of the test session's time zone.
    yield {
        "cusip": "N1",
        "price_clean": 98.0,
        "_loaded_at": datetime(2024, 3, 10, 2, 30),
    }


def _futures_rows(rng):
    for month, start_index in (("Z23", 40), ("H24", 90), ("M24", 140)):
        for day, price in zip(
            DAYS[start_index:], _random_walk(rng, 108, 0.3, 90), strict=False
        ):
            if rng.random() > 0.1:
                yield {
                    "contract_code": "TEN",
                    "contract_month": month,
                    "date": day,
                    **dict.fromkeys(("open", "high", "low", "settlement"), price),
                    "open_interest": rng.choice([100, 100, 200]),
                    "contract_type": "10Y",
                    "_loaded_at": _evening_timestamp(day),
                }


def _swap_rows(rng):
    for day in [date(2023, 12, 20) + timedelta(n) for n in range(16)]:
        for curve_type in ("SPOT", "TERM", "VAGUE", "UNLISTED"):
            for tenor in ("1Y", "2Y", "10Y", "15Y"):
                yield {
                    "govt_curve": "NORTH",
                    "date": day,
                    "tenor": tenor,
                    "rate": round(rng.gauss(0.04, 0.001), 5),
                    "curve_type": curve_type,
                    "quote_type": rng.choice(["MID", "MID", "MID", "BID"]),
                    "_loaded_at": _evening_timestamp(day),
                }


def _swaption_rows(rng):
    for day in DAYS[50:150:10]:
        for expiry, tenor in (("3M", "2Y"), ("1Y", "10Y"), ("5Y", "15Y")):
            for offset in (-50, -25, 0, 25, 50):
                yield {
                    "govt_curve": "NORTH",
                    "vol_type": "NORMAL",
                    "tenor": tenor,
                    "expiry": expiry,
                    "strike": f"ATM{offset:+d}" if offset else "ATM",
                    "date": day,
                    "volatility": f"{80 + offset / 20 + offset**2 / 900 + rng.gauss(0, 1):.1f}",
                    "desk_note": rng.choice(
                        ["2024-02-30", "2024", "2024-01-01T23:59:59"]
                    ),
                    "_loaded_at": _evening_timestamp(day),
                }


def _cap_rows(rng):
    for day in [date(2023, 12, 18) + timedelta(n) for n in range(8)]:
        for tenor, strike in {
            "6M": 0.04,
            "1Y": 0.04,
            "2Y": 0.0,
            "10Y": -0.01,
            "99Y": 0.05,
        }.items():
            for instrument_type in ("CAP", "FLOOR", "COLLAR"):
                yield {
                    "govt_curve": "NORTH",
                    "curve_type": "SPOT",
                    "date": day,
                    "tenor": tenor,
                    "strike": strike,
                    "instrument_type": instrument_type,
                    "volatility": round(rng.gauss(90, 5), 1),
                    "_loaded_at": _evening_timestamp(day),
                }


def _repo_rows(rng):
    for day in DAYS[60:230:3]:
        for term_days in rng.sample([0, 1, 7, 30, 91], 3):
            yield {
                "govt_curve": "NORTH",
                "date": day,
                "term_days": term_days,
                "rate": round(rng.gauss(0.04, 0.002), 5),
                "_loaded_at": _evening_timestamp(day),
            }


def _position_rows(rng):
    for category in ("LEVERAGED", "DEALER"):
        for day in weekdays(date(2023, 9, 5), 350)[::5]:
            is_constant = category == "DEALER" and day < date(2024, 10, 1)
            yield {
                "report_date": day,
                "contract": "TEN",
                "category": category,
                "long_positions": 500 if is_constant else rng.randint(0, 900),
                "short_positions": 200 if is_constant else rng.randint(0, 900),
                "_loaded_at": _evening_timestamp(day),
            }


def _catalog_rows():
    market = {"feed": "MARKET", "asset_class": "RATE", "benchmark_id": "BENCH"}
    curve = {"feed": "CURVE", "curve_type": "NORTH"}
    economic = {"feed": "ECONOMIC", "category": "OUTPUT", "unit": "INDEX"}
    rows = [
        *(
            dict(market, series_id=series_id)
            for series_id in ("BENCH", "BILL", "NOTE", "RAMP", "SILENT", None)
        ),
        dict(
            market,
            series_id="BILL",
            asset_class="TREASURY",
            benchmark_id="NOTE",
            indicator="a\nb",
        ),
        dict(market, series_id="BILL", asset_class="RETIRED", active=False),
        dict(market, series_id="FX", active=None),
        dict(market, series_id="NEW", asset_class="", maturity="30D"),
        dict(market, series_id="CORRUPT", asset_class=None),
        dict(market, series_id="JUNK", asset_class="é/ü"),
        dict(market, series_id="SHARED", asset_class="é/ü"),
        dict(curve, series_id="SHARED", tenor="2Y"),
        dict(curve, series_id="RENAMED", tenor="10Y"),
        dict(curve, series_id="NO_TENOR"),
        dict(curve, series_id="CORRUPT", tenor="5Y"),
        dict(curve, series_id="JUNK", tenor="5Y", curve_type="EAST"),
        *(
            dict(economic, series_id=series_id)
            for series_id in ("ECON0", "ECON0", "ECON_NEW", "SHARED", "NEW")
        ),
        dict(economic, series_id="ECON1", active=False),
    ]
    return [
        {"line_no": n, "active": True, "source": "ALPHA", **row}
        for n, row in enumerate(rows)
    ]


def _feed(rng):
    fetch_times = [datetime(2025, 3, 9, hour, 30, 5, 250) for hour in (1, 2, 3)]
    fetch_times.append(datetime(2025, 4, 1))
    days = [day.isoformat() for day in weekdays(date(2024, 9, 30), 12)]
    days += [
        "1799-12-31",
        "1800-01-01",
        "2024-03-01",
        "2024-12-31",
        "2025-03-31",
        "2025-04-01",
        None,
    ]
    releases = [
        None,
        "2024-04-05",
        "2024-05-05",
        "2024-06-30",
        "2025-03-31",
        "2025-04-01",
    ]
    series_ids = [
        "BILL",
        "NOTE",
        "RAMP",
        "FX",
        "NEW",
        "CORRUPT",
        "JUNK",
        "SHARED",
        "RENAMED",
        "NO_TENOR",
    ]
    series_ids += ["ECON0", "ECON1", "ECON_NEW", "bill", " BILL", *["BENCH"] * 30]
    for series_id in series_ids:
        for fetch_number, fetched_at in enumerate(fetch_times, 1):
            for _ in range(12):
                is_edge_case = series_id == "JUNK" or rng.random() < 0.3
                has_vintages = series_id.startswith("ECON")
                yield {
                    "series_id": series_id,
                    "date": rng.choice(days[: 5 * fetch_number]),
                    "value": (
                        rng.choice(
                            MALFORMED_VALUES[: 7 if series_id == "JUNK" else None]
                        )
                        if is_edge_case
                        else f"{rng.uniform(1, 5):.2f}"
                    ),
                    "realtime_start": rng.choice(releases) if has_vintages else None,
                    "realtime_end": (
                        rng.choice([*releases, "9999-12-31"]) if has_vintages else None
                    ),
                    "fetched_at": fetched_at,
                }
    yield {
        "series_id": "CORRUPT",
        "date": "2025-02-30",
        "value": "1",
        "fetched_at": fetch_times[1],
    }
    yield {
        "series_id": "SHARED",
        "date": "2025-02-03",
        "realtime_end": "2025-2-3",
        "value": "1",
    }


def _reference_lines():
    files = {
        "sources.csv": [
            "code,name",
            "ALPHA,Alpha Data,GOVERNMENT,1,,desk@alpha.example,TRUE",
            '"BETA, INC","Beta ""B"" \\ Sons", COMMERCIAL ,2147483648,"",,yes,surplus',
            "",
            " ",
            ",,,-3",
            "#GAMMA,Gamma,,1.5,,,False",
            "#GAMMA,Gamma,,1.5,,,False",
        ],
        "swap_conventions.csv": [
            "UNLISTED,header,,,,9,",
            "SPOT,XAQ,ACT/360,Annual,Daily,5,true",
            "SPOT,XAQ,ACT/360,Annual,Daily,0,false",
            '"TERM",XAQ,30/360,Semi-Annual,Quarterly,002,true',
            "VAGUE,XAQ,ACT/365,Quarterly,Daily,T+2,true",
        ],
        "holidays.csv": [
            "2023-12-27,Header Day",
            "2023-12-25,Old Name",
            '2023-12-25,"Winter, Deep"',
            "2024-01-01",
            '"2024-03-09",Saturday Feast',
            "2024-02-30,Never",
            " 2024-05-01,Padded",
            "2000-01-03,",
            "2035-01-01,Beyond",
        ],
        "policy_meetings.csv": [
            "meeting_date,decision_type,target_rate,dot_plot_median",
            "2023-07-03,,0.0500,",
            "2023-09-20,QT,30D, +5e-2 ",
            "2023-09-23,,0.05",
            "2023-11-01,,0.0475,",
            "2023-11-01,,0.0525,NaN",
            "2024-10-07, ,0.04,",
            "soon,,0.01,",
        ],
    }
    lines = [(name, text) for name, file_lines in files.items() for text in file_lines]
    return [
        {"line_id": n, "file_name": name, "line_text": text}
        for n, (name, text) in enumerate(lines)
    ]
