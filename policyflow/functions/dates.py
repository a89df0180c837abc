"""Date and interval functions for policy terms.

Timestamps are zone-less (``timestamp_ntz``).  Parsing accepts an explicit
list of layouts instead of guessing, and rejects impossible calendar dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from policyflow.functions.text import col_, strip_text

MICROS_PER_DAY = 86_400_000_000

# Accepted layouts of policy dates, in order of preference.
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?$"
_US = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"

# Three-letter English month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _int(text: Column) -> Column:
    return text.try_cast("int")


def parse_policy_timestamp(c: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``MM/dd/yyyy`` to ``timestamp_ntz``.

    A strict layout check comes first; the conversion itself is Spark's own
    string-to-timestamp cast (``try_cast``), which rejects impossible dates
    such as ``2021-02-30``.  ``31/31/2021``, ``0000-00-00``, ``TBD`` and empty
    text give null.
    """
    text = strip_text(col_(c).cast("string"))
    us_as_iso = F.regexp_replace(text, _US, "$3-$1-$2")
    return (
        F.when(text.rlike(_ISO) & ~text.startswith("0000"), text.try_cast("timestamp_ntz"))
        .when(text.rlike(_US) & ~text.endswith("0000"), us_as_iso.try_cast("timestamp_ntz"))
    )


def as_timestamp(c: Column | str, data_type: str) -> Column:
    """Parse text dates; keep values that are already timestamps."""
    if data_type.startswith("timestamp"):
        return col_(c).cast("timestamp_ntz")
    return parse_policy_timestamp(c)


def format_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp, null stays null."""
    return F.date_format(col_(c), "yyyy-MM-dd HH:mm:ss")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, floored; an hour of overlap gives -1."""
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def whole_months(days: Column | str) -> Column:
    """Days counted as 30-day months, truncated toward zero."""
    return (col_(days) / F.lit(30)).cast("int")


def calendar_months(start: Column | str, end: Column | str) -> Column:
    """12 x year difference + month difference; 1 Jan to 31 Dec is 11."""
    s, e = col_(start), col_(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + (F.month(e) - F.month(s))).cast("int")


def tenure_years(months: Column | str) -> Column:
    """Months / 12 rounded half to even (6 -> 0, 18 -> 2, 30 -> 2)."""
    return F.bround(col_(months).cast("double") / F.lit(12.0), 0)


def parse_month_label(c: Column | str) -> Column:
    """Booking month label to ``yyyy-MM-dd`` text.

    With ``-`` the trimmed text must be a real ``yyyy-MM-dd`` date and is kept
    as is; with ``'`` it is ``Mon'yy``; otherwise ``Mon yy`` with one space.
    ``yy`` from 69 to 99 is 19yy, from 00 to 68 is 20yy.  Unreadable labels,
    full month names included, give null.
    """
    text = strip_text(col_(c))
    iso_ok = (
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & ~text.startswith("0000")
        & text.try_cast("timestamp_ntz").isNotNull()
    )
    return (
        F.when(text.contains("-"), F.when(iso_ok, text))
        .when(text.contains("'"), _month_label(text, r"^([A-Za-z]{3})'([0-9]{2})$"))
        .otherwise(_month_label(text, r"^([A-Za-z]{3}) ([0-9]{2})$"))
    )


def _month_label(text: Column, pattern: str) -> Column:
    mon = F.lower(F.regexp_extract(text, pattern, 1))
    yy = _int(F.regexp_extract(text, pattern, 2))
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), mon)
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    return F.when(
        text.rlike(pattern) & (month_no > 0),
        F.format_string("%04d-%02d-01", year, month_no.cast("int")),
    )
