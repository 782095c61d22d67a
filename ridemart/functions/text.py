"""Codes and small facts read from free text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemart.functions._cols import as_col

# ASCII white space: blank, tab, line feed, vertical tab, form feed and
# carriage return (Java's \s in the patterns below is the same set).
ASCII_SPACE = " \t\n\u000b\f\r"
# The last comma-separated part of an address when it is two ASCII letters,
# possibly surrounded by white space.
DISTRICT = r",\s*([A-Za-z]{2})\s*\z"
# 12-hour clock with seconds: hour 1-12, minutes, seconds, one blank, AM/PM.
CLOCK_12H = r"^(0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"
# 24-hour clock without seconds: hour 0-23 and minutes.
CLOCK_24H = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
# A dispatch reference: exactly nine ASCII digits.
NINE_DIGITS = r"^[0-9]{9}\z"

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def trim_space(text) -> Column:
    """Remove leading and trailing ASCII white space (not only blanks)."""
    return F.btrim(as_col(text), F.lit(ASCII_SPACE))


def ascii_upper(text) -> Column:
    """Upper-case ASCII letters only; every other character is kept as is."""
    return F.translate(as_col(text), _LOWER, _UPPER)


def normalize_code(text) -> Column:
    """One spelling for a registry code: trimmed, ASCII upper case, empty to NULL."""
    return F.nullif(ascii_upper(trim_space(text)), F.lit(""))


def pickup_district(address) -> Column:
    """Two-letter district that ends an address after its last comma, upper case.

    ``' 874 Calder Ave, NH'`` gives ``NH``; an address without a comma or with
    words after the code gives NULL.
    """
    code = F.regexp_extract(as_col(address), DISTRICT, 1)
    return F.nullif(ascii_upper(code), F.lit(""))


def pickup_hour(text) -> Column:
    """Hour of day 0-23 from ``h:mm:ss AM/PM`` or ``H:mm`` text, else NULL."""
    c = as_col(text)
    h12 = F.regexp_extract(c, CLOCK_12H, 1).try_cast("int")
    pm = F.regexp_extract(c, CLOCK_12H, 2) == F.lit("PM")
    h24 = F.regexp_extract(c, CLOCK_24H, 1).try_cast("int")
    return (
        F.when(c.rlike(CLOCK_12H), (h12 % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0)))
        .when(c.rlike(CLOCK_24H), h24)
        .cast("int")
    )


def is_blank(text) -> Column:
    """True for a non-NULL value that is empty or only white space."""
    c = as_col(text)
    return c.isNotNull() & (trim_space(c) == F.lit(""))


def is_nine_digits(text) -> Column:
    """True when the value is exactly nine ASCII digits."""
    return as_col(text).rlike(NINE_DIGITS)
