"""Day parsing and naming.

The feeds spell days as text.  Parsing is strict about the shape of the day
and forgiving about what follows it: anything after a complete day (a clock
time, a note) is ignored, and every malformed value becomes NULL instead of
failing the job.  The expressions do not depend on the session's ANSI mode
or its datetime parser policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemart.functions._cols import as_col

# Month/day/year with a four-digit year, after optional blanks or tabs, and
# followed by a non-digit or the end of the text.
US_DATE = r"^[ \t]*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?:[^0-9]|\z)"
# Eight digits read as yyyyMMdd, not followed by a ninth digit.
COMPACT_DATE = r"^([0-9]{8})(?:[^0-9]|\z)"


def _real_day(parsed: Column) -> Column:
    # Year 0 parses under the year-of-era pattern but names no day of the
    # common era; treat it as malformed like any other impossible day.
    return F.when(F.year(parsed) >= 1, parsed)


def parse_us_date(text) -> Column:
    """Ride day from month/day/year text such as ``7/4/2018`` or ``07/04/2018``.

    Leading blanks and tabs are skipped; a two- or five-digit year, an
    impossible day (``2/30/2021``), an ISO spelling or any other text gives NULL.
    """
    body = F.regexp_extract(as_col(text), US_DATE, 1)
    return _real_day(F.try_to_date(body, "M/d/yyyy"))


def parse_compact_date(text) -> Column:
    """Weather day from ``yyyyMMdd`` text; trailing non-digits are ignored.

    No blank is skipped, so `` 20210309`` is NULL, as are seven-digit values
    and impossible days.
    """
    body = F.regexp_extract(as_col(text), COMPACT_DATE, 1)
    return _real_day(F.try_to_date(body, "yyyyMMdd"))


def weekday_name(day) -> Column:
    """Full English weekday name (``Saturday``) of a date; NULL stays NULL."""
    return F.date_format(as_col(day), "EEEE")


def month_start(day) -> Column:
    """First day of the date's month; NULL stays NULL."""
    return F.trunc(as_col(day), "month")
