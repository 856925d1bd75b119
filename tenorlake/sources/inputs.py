"""Input tables that jobs read from a data folder, always with an explicit schema."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tenorlake.lake import declared
from tenorlake.lake.files import Folder
from tenorlake.lake.spec import TableSpec
from tenorlake.lake.store import Lake
from tenorlake.operators.conform import union_by_name
from tenorlake.session import new_scratch_path
from tenorlake.sources import reference_files
from tenorlake.sources.csv_files import CSV_READ_OPTIONS

# Reader options for each supported file format, in detection order.
FORMAT_OPTIONS = {"parquet": {}, "json": {}, "csv": CSV_READ_OPTIONS}


def _derive_input_spec(spec: TableSpec, name: str, **overrides: str) -> TableSpec:
    return replace(spec, layer="input", name=name, **overrides)


_SPECS = (
    TableSpec(
        "input",
        "series_feed",
        "Observations as the provider returned them, all as text",
        "series_id string, date string, value string, realtime_start string, "
        "realtime_end string, fetched_at timestamp_ntz",
    ),
    TableSpec(
        "input",
        "series_catalog",
        "Which series to load and how to label them",
        "line_no bigint, series_id string, feed string, indicator string, asset_class string, "
        "maturity string, benchmark_id string, tenor string, curve_type string, frequency string, "
        "unit string, category string, subcategory string, source string, active boolean",
    ),
    TableSpec(
        "input",
        "reference_lines",
        "The lines of the hand-kept CSV files",
        "line_id bigint, file_name string, line_text string",
    ),
    _derive_input_spec(declared.MARKET_DATA, "market_data"),
    _derive_input_spec(declared.TREASURY_YIELDS, "treasury_yields"),
    _derive_input_spec(declared.ECONOMIC_INDICATORS, "economic_indicators"),
    _derive_input_spec(
        declared.TREASURY_AUCTIONS,
        "treasury_auctions",
        columns="cusip string, auction_date date, issue_date date, maturity_date date, "
        "int_rate double, high_investment_rate double, security_type string, "
        "security_term string, total_accepted_amt bigint, competitive_accepted_amt bigint, "
        "noncompetitive_accepted_amt bigint, govt_curve string, conversion_factors "
        "array<struct<contract_code: string, contract_month: string, factor: double>>, "
        "source string, _loaded_at timestamp_ntz",
    ),
    _derive_input_spec(
        declared.TREASURY_PRICES,
        "treasury_prices",
        columns="cusip string, date date, price_clean double, bid double, ask double, "
        "volume bigint, source string, _loaded_at timestamp_ntz",
    ),
    _derive_input_spec(
        declared.TREASURY_FUTURES,
        "treasury_futures",
        columns="contract_code string, contract_month string, date date, price double, "
        "open double, high double, low double, volume bigint, open_interest bigint, "
        "settlement double, contract_type string, _loaded_at timestamp_ntz",
    ),
    _derive_input_spec(declared.MARKET_SWAP_RATES, "swap_rates"),
    _derive_input_spec(
        declared.SWAPTION_VOLS,
        "swaption_vols",
        columns="govt_curve string, vol_type string, tenor string, expiry string, strike string, "
        "date date, volatility string, desk_note string, source string, _loaded_at timestamp_ntz",
    ),
    _derive_input_spec(declared.TRADER_POSITIONS, "trader_positions"),
    _derive_input_spec(declared.MARKET_CAPFLOOR_VOLS, "capfloor_vols"),
    _derive_input_spec(declared.REPO_RATES, "repo_rates"),
)
INPUTS = {spec.name: spec for spec in _SPECS}

# Lake tables used as a fallback when an input file is missing.
LAKE_TABLES = {
    "market_data": declared.MARKET_DATA,
    "treasury_yields": declared.TREASURY_YIELDS,
    "economic_indicators": declared.ECONOMIC_INDICATORS,
    "treasury_prices": declared.TREASURY_PRICES,
    "treasury_futures": declared.TREASURY_FUTURES,
    **{spec.name: spec for spec in declared.OPTIONAL_RAW_TABLES},
    **{
        name: replace(INPUTS[name], layer="ref")
        for name in ("series_catalog", "reference_lines")
    },
}


def detect_format(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the file format of a table in the data folder, or None if it is missing."""
    folder = Folder(spark, data_dir)
    return next((ext for ext in FORMAT_OPTIONS if folder.holds(f"{name}.{ext}")), None)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, ``<name>.json`` or ``<name>.csv`` from a data folder.

    If none exists, ``reference_lines`` falls back to the manually maintained CSV files in the
    folder. If the folder is a lake, the inputs in ``LAKE_TABLES`` fall back to its tables.
    """
    schema = INPUTS[name].schema
    if file_format := detect_format(spark, data_dir, name):
        path = f"{data_dir}/{name}.{file_format}"
        return spark.read.load(path, file_format, schema, **FORMAT_OPTIONS[file_format])
    if name == "reference_lines":
        file_names = list(
            filter(Folder(spark, data_dir).holds, reference_files.FILE_NAMES)
        )
        if file_names:
            return union_by_name(
                reference_files.read_lines(spark, data_dir, f) for f in file_names
            )
    if name in LAKE_TABLES:
        table = Lake(spark, data_dir).table(LAKE_TABLES[name].full_name)
        if table.exists():
            return table.read().to(schema)
    raise FileNotFoundError(f"{data_dir} holds no table {name}.")


def reference_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the folder of seed CSV files, extracting them from ``reference_lines`` if present."""
    if not detect_format(spark, data_dir, "reference_lines"):
        return data_dir
    folder = new_scratch_path(spark, "reference-files")
    file_names = [f"{spec.name}.csv" for spec in declared.SEED_TABLES]
    reference_files.write_files(
        read_input(spark, data_dir, "reference_lines"), folder, file_names
    )
    return folder
