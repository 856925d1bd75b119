"""Strict parsing of raw string columns. Every parser returns null for invalid input.

Spark's built-in casts are too lenient for provider data: they read ``30D`` as 30.0, ``NaN`` as a
number and ``2024`` as a date. Each cast here is therefore guarded by a regex.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    TimestampNTZType,
)

from tenorlake.functions.values import ColumnOrName, as_column, finite_or_null

_DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_MONTH_ABBREVIATIONS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
# Supported timestamp format fields, and the default used when a format omits one.
_FORMAT_FIELD_DEFAULTS = {
    "yyyy": None,
    "MMM": None,
    "MM": "01",
    "dd": "01",
    "HH": "00",
    "mm": "00",
    "ss": "00",
}


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the entire string matches; a trailing newline is not ignored."""
    return as_column(text).rlike(rf"^(?:{pattern})\z")


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a finite double; a sign, an exponent and surrounding spaces are allowed."""
    return F.when(
        is_full_match(text, _DECIMAL_PATTERN),
        finite_or_null(as_column(text).try_cast("double")),
    )


def whole_number(text: ColumnOrName, kind: DataType | str = "int") -> Column:
    """Parse an integer that fits the given type."""
    return F.when(is_full_match(text, _INTEGER_PATTERN), as_column(text).try_cast(kind))


def truth_value(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` as a boolean, case-insensitively."""
    lowered = F.lower(text)
    return F.when(lowered.isin("true", "false"), lowered == "true")


def real_day(text: ColumnOrName) -> Column:
    """Parse a valid calendar date formatted exactly as yyyy-MM-dd."""
    return F.when(is_full_match(text, _DATE_PATTERN), as_column(text).try_cast("date"))


def real_time(text: ColumnOrName, fractions: bool = False) -> Column:
    """Parse a date, optionally followed by a space or ``T`` and HH:mm:ss, as ``timestamp_ntz``."""
    time_pattern = _TIME_PATTERN + (r"(?:\.[0-9]{1,9})?" if fractions else "")
    # Check the fifth character first: it rejects most strings and is far cheaper than the regex.
    is_well_formed = (F.substring(text, 5, 1) == "-") & is_full_match(
        text, f"{_DATE_PATTERN}(?:[ T]{time_pattern})?"
    )
    return F.when(is_well_formed, as_column(text).try_cast("timestamp_ntz"))


def parse_timestamp(text: ColumnOrName, time_format: str) -> Column:
    """Parse a ``timestamp_ntz`` that exactly matches a format such as ``dd/MM/yyyy HH:mm``.

    Supported fields are yyyy, MM, MMM (e.g. ``Jan``), dd, HH, mm and ss, all fixed-width. The
    letters T and Z and all non-letter characters are matched literally.
    """
    field_offsets, pattern = {}, ""
    for match in re.finditer(
        "|".join([*_FORMAT_FIELD_DEFAULTS, "."]), time_format, re.DOTALL
    ):
        token = match[0]
        if token in _FORMAT_FIELD_DEFAULTS:
            field_offsets[token] = match.start()
            pattern += (
                f"(?:{'|'.join(_MONTH_ABBREVIATIONS)})"
                if token == "MMM"
                else f"[0-9]{{{len(token)}}}"
            )
        elif token.isascii() and token.isalpha() and token not in "TZ":
            raise ValueError(
                f"The format {time_format!r} has a field other than {[*_FORMAT_FIELD_DEFAULTS]}."
            )
        else:
            pattern += re.escape(token)
    if "yyyy" not in field_offsets:
        raise ValueError(f"The format {time_format!r} has no year.")
    parts = {name: F.lit(default) for name, default in _FORMAT_FIELD_DEFAULTS.items()}
    parts |= {
        name: F.substring(text, start + 1, len(name))
        for name, start in field_offsets.items()
    }
    if "MMM" in field_offsets:
        month_number = F.find_in_set(
            parts["MMM"], F.lit(",".join(_MONTH_ABBREVIATIONS))
        )
        parts["MM"] = F.lpad(month_number.cast("string"), 2, "0")
    date_part = F.concat_ws("-", parts["yyyy"], parts["MM"], parts["dd"])
    time_part = F.concat_ws(":", parts["HH"], parts["mm"], parts["ss"])
    return F.when(
        is_full_match(text, pattern), real_time(F.concat_ws(" ", date_part, time_part))
    )


def parse_as(text: ColumnOrName, kind: DataType) -> Column:
    """Parse a string with the strict parser for the given data type; arrays are parsed as JSON."""
    if isinstance(kind, DoubleType):
        return decimal_number(text)
    if isinstance(kind, IntegralType):
        return whole_number(text, kind)
    if isinstance(kind, BooleanType):
        return truth_value(text)
    if isinstance(kind, DateType):
        return real_day(text)
    if isinstance(kind, TimestampNTZType):
        return real_time(text, fractions=True)
    if isinstance(kind, ArrayType):
        return F.from_json(text, kind)
    return as_column(text).try_cast(kind)
