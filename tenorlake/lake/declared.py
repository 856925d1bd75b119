"""Standard raw and reference table specs, and the allowed values for categorical columns."""

from dataclasses import replace

from tenorlake.functions.daycount import CONVENTIONS
from tenorlake.lake.layout import PERIOD_COLUMN, Layout
from tenorlake.lake.spec import TableSpec

MARKET_DATA = TableSpec(
    "raw",
    "us_market_data",
    "Market series with one number a day, such as rates, exchange rates and commodity prices",
    "series_id string, date date, value double, indicator string, asset_class string, "
    "maturity string, source string, _loaded_at timestamp_ntz",
    grain="DAILY",
    time_column="date",
    partition_column="asset_class",
    layout=Layout(
        "asset_class",
        cluster_by=("asset_class", PERIOD_COLUMN),
        sort_by=("series_id", "date"),
        period_of="date",
    ),
)
ECONOMIC_INDICATORS = TableSpec(
    "raw",
    "us_economic_indicators",
    "Economic figures with one row for each release of each observation",
    "series_id string, category string, subcategory string, observation_date date, value double, "
    "realtime_start date, realtime_end date, indicator string, unit string, source string, "
    "frequency string, _loaded_at timestamp_ntz",
    grain="MIXED",
    time_column="observation_date",
    revision_columns=("realtime_start", "realtime_end"),
    partition_column="category",
    layout=Layout(
        "category",
        cluster_by=("category", PERIOD_COLUMN),
        sort_by=("series_id", "observation_date", "realtime_start"),
        period_of="observation_date",
    ),
)
POLICY_MEETINGS = TableSpec(
    "raw",
    "fomc_events",
    "Central bank meetings and their decisions",
    "meeting_date date, decision_type string, target_rate double, rate_change double, "
    "dot_plot_median double, statement_hawkish_score double, _loaded_at timestamp_ntz",
    grain="EVENT_BASED",
    time_column="meeting_date",
    layout=Layout(sort_by=("meeting_date",)),
)
TREASURY_YIELDS = TableSpec(
    "raw",
    "us_treasury_yields",
    "Points of government yield curves, by curve, day and tenor",
    "series_id string, date date, tenor string, yield double, indicator string, "
    "curve_type string, bid double, ask double, source string, _loaded_at timestamp_ntz",
    grain="DAILY",
    time_column="date",
    partition_column="curve_type",
    layout=Layout(
        cluster_by=(PERIOD_COLUMN,),
        sort_by=("curve_type", "date", "tenor"),
        period_of="date",
        period_months=3,
    ),
)
TREASURY_PRICES = TableSpec(
    "raw",
    "us_treasury_prices",
    "Quotes of single government securities",
    "cusip string, date date, price_clean double, price_dirty double, yield double, bid double, "
    "ask double, bid_yield double, ask_yield double, volume bigint, source string, "
    "_loaded_at timestamp_ntz",
    grain="DAILY",
    time_column="date",
    partition_column="date",
    layout=Layout(month_of="date", cluster_by=("month",), sort_by=("cusip", "date")),
)
TREASURY_AUCTIONS = TableSpec(
    "raw",
    "us_treasury_auctions",
    "Results of government debt sales, reopenings included",
    "cusip string, auction_date date, issue_date date, maturity_date date, int_rate double, "
    "high_investment_rate double, security_type string, security_term string, "
    "total_accepted_amt bigint, competitive_accepted_amt bigint, "
    "noncompetitive_accepted_amt bigint, ust_label string, source string, "
    "_loaded_at timestamp_ntz",
    grain="EVENT_BASED",
    time_column="auction_date",
    partition_column="security_type",
    layout=Layout(
        "security_type", cluster_by=("cusip",), sort_by=("cusip", "auction_date")
    ),
)
TREASURY_FUTURES = TableSpec(
    "raw",
    "us_treasury_futures",
    "Trading sessions of government bond futures, by contract and delivery month",
    "contract_code string, contract_month string, date date, price double, open double, "
    "high double, low double, volume bigint, open_interest bigint, settlement double, "
    "prior_settlement double, contract_type string, _loaded_at timestamp_ntz",
    grain="DAILY",
    time_column="date",
    partition_column="contract_type",
    layout=Layout(
        "contract_type",
        cluster_by=("contract_code",),
        sort_by=("contract_code", "contract_month", "date"),
    ),
)
SWAP_RATES = TableSpec(
    "raw",
    "us_swap_rates",
    "Par swap rates by kind of swap, tenor and side",
    "date date, tenor string, rate double, curve_type string, quote_type string, source string, "
    "_loaded_at timestamp_ntz",
    grain="DAILY",
    time_column="date",
    partition_column="curve_type",
    layout=Layout("curve_type", cluster_by=("date",), sort_by=("date", "tenor")),
)
SWAPTION_VOLS = TableSpec(
    "raw",
    "us_swaption_vols",
    "Implied swaption volatilities by expiry, tenor and strike",
    "date date, expiry string, tenor string, strike string, vol_type string, volatility double, "
    "delta double, source string, _loaded_at timestamp_ntz",
    grain="DAILY",
    time_column="date",
    partition_column="date",
    layout=Layout(
        month_of="date", cluster_by=("month",), sort_by=("date", "expiry", "tenor")
    ),
)
CAPFLOOR_VOLS = TableSpec(
    "raw",
    "us_capfloor_vols",
    "Implied volatilities of caps and floors by tenor and strike",
    "date date, tenor string, strike double, instrument_type string, volatility double, "
    "curve_type string, source string, _loaded_at timestamp_ntz",
    grain="DAILY",
    time_column="date",
    partition_column="instrument_type",
    layout=Layout("instrument_type", cluster_by=("date",), sort_by=("date", "tenor")),
)
CALCULATED_SPREADS = TableSpec(
    "raw",
    "calculated_spreads",
    "Spreads between tenors, with how unusual each one is",
    "date date, spread_type string, tenor_1 string, tenor_2 string, tenor_3 string, "
    "spread_value double, z_score_20d double, z_score_60d double, percentile_1y double, "
    "_loaded_at timestamp_ntz",
    grain="DAILY",
    time_column="date",
    partition_column="spread_type",
    layout=Layout("spread_type", period_of="date"),
)
POSITIONING = TableSpec(
    "raw",
    "cftc_positioning",
    "Weekly futures positions of each category of trader",
    "report_date date, contract string, category string, long_positions bigint, "
    "short_positions bigint, net_positions bigint, change_long bigint, change_short bigint, "
    "_loaded_at timestamp_ntz",
    grain="WEEKLY",
    time_column="report_date",
    partition_column="contract",
    layout=Layout(
        cluster_by=("contract",),
        sort_by=("contract", "category", "report_date"),
        period_of="report_date",
    ),
)
REALIZED_VOLATILITY = TableSpec(
    "raw",
    "realized_volatility",
    "Volatility of each instrument over trailing windows of days",
    "date date, instrument string, window int, realized_vol double, realized_vol_bp double, "
    "_loaded_at timestamp_ntz",
    grain="DAILY",
    time_column="date",
    partition_column="instrument",
    # Rows are computed per instrument, so no clustering is needed.
    layout=Layout(sort_by=("instrument", "date"), period_of="date"),
)
CURVE_PARAMETERS = TableSpec(
    "raw",
    "fitted_curve_parameters",
    "Parameters of curve models, one row for each curve, day and parameter",
    "date date, curve_name string, model_type string, parameter_name string, "
    "parameter_value double, goodness_of_fit double, source string, _loaded_at timestamp_ntz",
    grain="DAILY",
    time_column="date",
    partition_column="curve_name",
    layout=Layout(
        "model_type", cluster_by=("curve_name",), sort_by=("curve_name", "date")
    ),
)

ECONOMIC_SERIES = TableSpec(
    "ref",
    "us_economic",
    "Catalogue lines of the economic series",
    "series_id string, indicator string, frequency string, unit string, category string, "
    "subcategory string, active boolean, _loaded_at timestamp_ntz",
)
SECURITIES = TableSpec(
    "ref",
    "treasury_securities",
    "Terms of every government security",
    "cusip string, security_type string, issue_date date, maturity_date date, "
    "coupon_rate double, original_term string, is_active boolean, callable boolean, "
    "reopening_of string, source string, _loaded_at timestamp_ntz",
    grain="SLOWLY_CHANGING",
    layout=Layout(sort_by=("cusip",)),
)
COUNTRIES = TableSpec(
    "ref",
    "countries",
    "Countries with their central bank, currency and time zone",
    "country_code string, country_name string, central_bank string, central_bank_abbrev string, "
    "default_currency string, market_timezone string, is_active boolean",
)
SOURCES = TableSpec(
    "ref",
    "sources",
    "Providers of data and how far each is trusted",
    "source_code string, source_name string, source_type string, reliability_tier int, "
    "api_endpoint string, contact_info string, is_active boolean",
)
SWAP_CONVENTIONS = TableSpec(
    "ref",
    "swap_conventions",
    "Payment and settlement rules of each kind of swap",
    "curve_type string, currency string, day_count string, fixed_frequency string, "
    "float_frequency string, settlement_lag int, is_active boolean",
)
DATE_DIMENSION = TableSpec(
    "ref",
    "date_dimension",
    "Every calendar day with its attributes and neighbouring business days",
    "date date, year int, quarter int, month int, day int, day_of_week int, day_name string, "
    "is_business_day boolean, is_month_end boolean, is_quarter_end boolean, "
    "is_year_end boolean, is_holiday boolean, holiday_name string, prior_business_day date, "
    "next_business_day date",
    grain="DAILY",
    time_column="date",
)


def _prepend_columns(
    spec: TableSpec, columns: str, name: str | None = None
) -> TableSpec:
    return replace(spec, name=name or spec.name, columns=f"{columns}, {spec.columns}")


# Multi-market variants of the single-market tables above, created on first load.
MARKET_AUCTIONS = _prepend_columns(
    TREASURY_AUCTIONS,
    "govt_curve string, conversion_factors "
    "array<struct<contract_code: string, contract_month: string, factor: double>>",
    "treasury_auctions",
)
MARKET_SWAP_RATES = _prepend_columns(SWAP_RATES, "govt_curve string", "swap_rates")
MARKET_SWAPTION_VOLS = _prepend_columns(
    SWAPTION_VOLS, "govt_curve string", "swaption_vols"
)
MARKET_CAPFLOOR_VOLS = _prepend_columns(
    CAPFLOOR_VOLS, "govt_curve string", "capfloor_vols"
)
MULTI_MARKET_VARIANTS = {
    TREASURY_AUCTIONS: MARKET_AUCTIONS,
    SWAP_RATES: MARKET_SWAP_RATES,
    SWAPTION_VOLS: MARKET_SWAPTION_VOLS,
    CAPFLOOR_VOLS: MARKET_CAPFLOOR_VOLS,
}
REPO_RATES = TableSpec(
    "raw",
    "repo_rates",
    "Rates of loans against government bonds, by market, day and term",
    "govt_curve string, date date, term_days bigint, rate double, source string, "
    "_loaded_at timestamp_ntz",
    grain="DAILY",
    time_column="date",
    partition_column="govt_curve",
    layout=Layout(
        cluster_by=(PERIOD_COLUMN,), sort_by=("govt_curve", "date"), period_of="date"
    ),
)
TRADER_POSITIONS = replace(
    POSITIONING,
    name="trader_positions",
    columns="report_date date, contract string, category string, long_positions bigint, "
    "short_positions bigint, _loaded_at timestamp_ntz",
)

# These columns are added to the derived tables when they are first populated.
DERIVED_SPREADS = _prepend_columns(
    CALCULATED_SPREADS, "curve_type string, entity string, counterpart string"
)
DERIVED_VOLATILITY = _prepend_columns(
    REALIZED_VOLATILITY, "instrument_kind string, window_days int"
)
DERIVED_POSITIONING = _prepend_columns(
    POSITIONING, "change_net bigint, net_z_score double"
)

RAW_TABLES = (
    MARKET_DATA,
    ECONOMIC_INDICATORS,
    POLICY_MEETINGS,
    TREASURY_YIELDS,
    TREASURY_PRICES,
    TREASURY_AUCTIONS,
    TREASURY_FUTURES,
    SWAP_RATES,
    SWAPTION_VOLS,
    CAPFLOOR_VOLS,
    CALCULATED_SPREADS,
    POSITIONING,
    REALIZED_VOLATILITY,
    CURVE_PARAMETERS,
)
OPTIONAL_RAW_TABLES = (*MULTI_MARKET_VARIANTS.values(), REPO_RATES, TRADER_POSITIONS)
# Manually maintained reference tables, each seeded from a CSV file named after the table.
SEED_TABLES = (COUNTRIES, SOURCES, SWAP_CONVENTIONS)
ALL_TABLES = (*RAW_TABLES, ECONOMIC_SERIES, SECURITIES, *SEED_TABLES, DATE_DIMENSION)

# Allowed values for each categorical domain. Provider codes come from the sources file instead.
DOMAINS = {
    "country_code": ("US", "GB"),
    "yield_type": ("EOD", "BID", "OFFER", "MID"),
    "frequency_type": ("BIZDAILY", "DAILY", "WEEKLY", "MONTHLY", "QUARTERLY", "ANNUAL"),
    "revision_type": ("PRELIMINARY", "REVISED", "FINAL"),
    "currency_code": ("USD", "GBP"),
    "unit_type": ("PERCENT", "INDEX", "BILLIONS", "MILLIONS", "THOUSANDS", "RATE"),
    "security_type": ("BILL", "NOTE", "BOND", "TIPS", "STRIP"),
    "curve_method": ("LINEAR", "CUBIC_SPLINE", "NELSON_SIEGEL", "SVENSSON"),
    "day_count_convention": CONVENTIONS,
}
