"""Date parsing for the export's three date spellings, and the business-day count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, trim_spaces

# The export's date spellings: (name, whole-text shape, Spark pattern).
# Month-first slashes (10/03/2025 or 1/5/2026), ISO (2025-10-03) and day-month-name
# (03-Oct-2025, month name in any case). The shape check rejects anything the
# pattern parser would stretch, such as three-digit months, and the year 0, which the
# calendar doesn't have.
DATE_FORMATS = [
    ("mdy", "^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\\z", "M/d/yyyy"),
    ("iso", "^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\\z", "yyyy-M-d"),
    ("dmy", "^[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\\z", "d-MMM-yyyy"),
]


def parse_date_as(c: Column | str, fmt: str) -> Column:
    """Parse the trimmed text under one named format of DATE_FORMATS; NULL when it does not fit
    or the date does not exist (02/30/2025, 2025-11-31)."""
    _, shape, pattern = next(f for f in DATE_FORMATS if f[0] == fmt)
    t = trim_spaces(c)
    return F.when(t.rlike(shape), F.try_to_date(t, pattern))


def parse_mixed_date(c: Column | str) -> Column:
    """The date a text denotes under any of the export's spellings, else NULL.

    Slash dates are always month first. Junk such as TBD, spreadsheet serial
    numbers and the empty string gives NULL, never an error.
    """
    return F.coalesce(*[parse_date_as(c, name) for name, _, _ in DATE_FORMATS])


def is_bad_date(c: Column | str) -> Column:
    """Text that is non-empty after trimming ASCII spaces but parses under no spelling."""
    t = trim_spaces(c)
    return (t != "") & parse_mixed_date(c).isNull()


# A Monday, the origin of the weekday arithmetic below.
_MONDAY = "1970-01-05"


def _weekdays_before(n: Column) -> Column:
    """Monday-to-Friday days in [origin, origin + n) for an integer day offset n."""
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def business_days(start: Column | str, end: Column | str) -> Column:
    """Weekdays from start to end, both ends counted, no holidays (Excel's NETWORKDAYS).

    Negative when end is before start: minus the weekdays from end to start. NULL
    when either date is NULL. Closed form on day numbers, so no calendar table and
    no per-day expansion is needed.
    """
    a = F.datediff(_col(start), F.lit(_MONDAY).cast("date"))
    b = F.datediff(_col(end), F.lit(_MONDAY).cast("date"))
    forward = _weekdays_before(b + 1) - _weekdays_before(a)
    backward = _weekdays_before(b) - _weekdays_before(a + 1)
    return F.when(a <= b, forward).otherwise(backward).cast("int")


def utc_wall_clock(ts: Column | str) -> Column:
    """A timestamp's UTC calendar date and time as TIMESTAMP_NTZ, whatever the session
    time zone, for grouping by UTC day or month."""
    return F.convert_timezone(None, F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
