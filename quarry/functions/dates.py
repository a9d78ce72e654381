"""Date and time expressions that do not depend on the session time zone.

Inputs are wall-clock TIMESTAMP_NTZ values. Parsing goes through
``try_to_timestamp`` (invalid text gives NULL instead of failing the job) and
zone shifts use ``convert_timezone`` on NTZ values, so daylight-saving rules
come from the named zone only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# US-style build times: month/day/year without leading zeros, seconds optional.
US_DATETIME_PATTERNS = ("M/d/yyyy H:mm:ss", "M/d/yyyy H:mm")
# The parser takes leading zeros as well, so this form is checked beforehand.
US_DATETIME_FORM = r"^[1-9]\d?/[1-9]\d?/\d{4} (0|[1-9]\d?):\d\d(:\d\d)?$"
# Incident report times: zero-padded 12-hour clock with AM/PM.
REPORT_DATETIME_PATTERN = "MM/dd/yyyy hh:mm:ss a"


def parse_wall_time(text: Column, patterns: Sequence[str]) -> Column:
    """The first pattern that parses ``text`` exactly, as TIMESTAMP_NTZ; NULL if none does.

    Impossible dates (February 30th, month 16) and empty text give NULL. Run
    with the session zone pinned to UTC (``quarry.session.use_utc``): UTC has no
    daylight-saving gaps, so every wall time exists and comes back unchanged.
    """
    parsed = [F.try_to_timestamp(text, F.lit(p)) for p in patterns]
    instant = F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]
    return instant.cast("timestamp_ntz")


def utc_to_zone(wall_utc: Column, zone: str) -> Column:
    """Shift a UTC wall time to the wall time of ``zone`` (daylight saving included)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), wall_utc)


def month_bounds(month: str) -> tuple[str, str]:
    """Half-open date range [first day, first day of next month) of a yyyy-MM month."""
    year, mon = (int(p) for p in month.split("-"))
    nxt = (year + (mon == 12), mon % 12 + 1)
    return f"{year:04d}-{mon:02d}-01", f"{nxt[0]:04d}-{nxt[1]:02d}-01"


def in_month(ts: Column, month: str) -> Column:
    """True when the calendar date of ``ts`` falls in ``month``; a range the scan can prune on."""
    start, end = month_bounds(month)
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))


def month_number(ts: Column) -> Column:
    """Calendar months since year 0, so that neighbouring months differ by one."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_key(number: Column) -> Column:
    """The yyyyMM integer of a month number."""
    return (F.floor(number / 12) * 100 + number % 12 + 1).cast("int")
