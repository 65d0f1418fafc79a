"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-month-year text: one or two digits, hyphen, one or two digits, hyphen,
# one to four digits, nothing else.
DMY_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,4}$"

_MICROS_PER_DAY = 86_400_000_000


def parse_dmy(text: Column) -> Column:
    """Parse day-month-year text into a date; null for other shapes or impossible dates.

    The year is taken as written (``1-1-25`` is year 25). Impossible calendar
    dates such as 31-02-2025 give null because the parser is strict.
    Texts with all ten characters are put in ISO order and cast, which takes
    a fraction of the time of parsing them by a pattern.
    """
    iso = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    date = F.when(F.char_length(text) == 10, iso.try_cast("date")).otherwise(F.try_to_date(text, "d-M-y"))
    return F.when(text.rlike(DMY_SHAPE), date)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))
