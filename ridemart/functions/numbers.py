"""Numeric readings of measure text and the ten-point bands built on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemart.functions._cols import as_col

# Optional sign, digits, optionally a point and more digits; nothing else,
# not even surrounding blanks.  Group 1 is the integer part.
LENIENT_INT = r"^([+-]?[0-9]+)(?:\.[0-9]*)?\z"
# A precipitation amount: digits, optionally a point and digits.
PRECIP_AMOUNT = r"^[0-9]+(?:\.[0-9]+)?\z"
# The same amount when every digit is zero.
PRECIP_ZERO = r"^0+(?:\.0+)?\z"
# The marker for a trace of precipitation.
PRECIP_TRACE = "T"


def lenient_int_cast(text) -> Column:
    """Integer part of numeric text, truncated toward zero.

    ``'74'``, ``'+74'`` and ``'74.9'`` give 74 and ``'-3.5'`` gives -3.  Text
    that is not a plain decimal number (``'T'``, ``' 79 '``, ``'1e2'``, ``''``)
    or does not fit a 32-bit integer gives NULL.
    """
    digits = F.regexp_extract(as_col(text), LENIENT_INT, 1)
    return digits.try_cast("int")


def ten_band(value) -> Column:
    """Centre of the ten-point band of an integer: ``(v + 5) div 10 * 10``.

    Division truncates toward zero, so -14..4 give 0, 45..54 give 50 and -15
    gives -10.  The sum is formed in 64 bits; a band outside the 32-bit range
    gives NULL instead of wrapping.
    """
    shifted = as_col(value).cast("long") + F.lit(5)
    return (F.call_function("div", shifted, F.lit(10)) * F.lit(10)).try_cast("int")


def humidity_band(text) -> Column:
    """Humidity band of measure text: :func:`ten_band` of :func:`lenient_int_cast`."""
    return ten_band(lenient_int_cast(text))


def precip_class(text) -> Column:
    """``'trace'``, ``'dry'``, ``'wet'`` or ``'unknown'`` for a precipitation text."""
    c = as_col(text)
    return (
        F.when(c == F.lit(PRECIP_TRACE), F.lit("trace"))
        .when(c.rlike(PRECIP_ZERO), F.lit("dry"))
        .when(c.rlike(PRECIP_AMOUNT), F.lit("wet"))
        .otherwise(F.lit("unknown"))
    )


def is_wet(text) -> Column:
    """True when the precipitation text is an amount above zero (a trace is not)."""
    c = as_col(text)
    return F.coalesce(c.rlike(PRECIP_AMOUNT) & ~c.rlike(PRECIP_ZERO), F.lit(False))
