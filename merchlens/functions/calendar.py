"""Wall-clock time parsing and calendar columns.

Purchase times arrive as text in local wall-clock time. They are parsed to
``timestamp_ntz`` so that no session time zone can shift them, and calendar
parts are derived with zone-free functions (``year``, ``month``, ``hour``)
rather than ``date_format``, which formats through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The only accepted layouts, "yyyy-MM-dd HH:mm:ss" and the date alone, with any
# spaces and tabs around them; the first group is the text without them.
WALL_CLOCK_LAYOUT = r"^[ \t]*([0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?)[ \t]*\z"

# English month abbreviations, January first, for "MMM yyyy" labels.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

CALENDAR_COLUMNS = ["month", "month_sort", "year", "month_num", "hour"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: str | Column) -> Column:
    """Text to ``timestamp_ntz``; anything but the two layouts becomes NULL.

    Surrounding spaces and tabs are ignored. One ``regexp_extract`` takes the
    strict layout out of the text (or nothing, which casts to NULL), so each
    value is scanned once; impossible dates and times (month 13, 30 February,
    hour 24) are NULL through ``try_cast``.
    """
    return F.regexp_extract(_col(text), WALL_CLOCK_LAYOUT, 1).try_cast("timestamp_ntz")


def month_sort(ts: str | Column) -> Column:
    """``yyyy-MM`` of a wall-clock time; NULL with it."""
    t = _col(ts)
    return F.concat(F.lpad(F.year(t).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(F.month(t).cast("string"), 2, "0"))


def month_label(ts: str | Column) -> Column:
    """English ``MMM yyyy`` label, such as ``Jan 2017``; NULL with the time."""
    t = _col(ts)
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(F.element_at(names, F.month(t)), F.lit(" "),
                    F.lpad(F.year(t).cast("string"), 4, "0"))


def with_calendar_columns(df: DataFrame, ts_col: str = "purchase_date") -> DataFrame:
    """Parse ``ts_col`` in place and add month, month_sort, year, month_num, hour."""
    parsed = df.withColumn(ts_col, parse_wall_clock(ts_col))
    t = F.col(ts_col)
    return parsed.withColumns({
        "month": month_label(t),
        "month_sort": month_sort(t),
        "year": F.year(t),
        "month_num": F.month(t),
        "hour": F.hour(t),
    })


def wall_clock_seconds(ts: str | Column) -> Column:
    """Whole seconds of a wall-clock time since 1970-01-01 00:00, zone-free.

    ``unix_timestamp`` reads a ``timestamp_ntz`` as UTC, whatever the session zone.
    """
    return F.unix_timestamp(_col(ts).cast("timestamp_ntz")).cast("long")


def wall_clock_instant(ts: str | Column) -> Column:
    """The wall-clock time read as if it were UTC, as a ``timestamp``.

    Event-time watermarks need a ``timestamp``; reading wall-clock time as UTC
    keeps every window aligned to wall-clock boundaries in any session zone.
    """
    return F.timestamp_seconds(wall_clock_seconds(ts))


def utc_day(instant: str | Column) -> Column:
    """Calendar day of a ``timestamp`` in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(instant)) / F.lit(86400)).cast("int"))


def month_index(ts: str | Column) -> Column:
    """Months since year 0 (``year * 12 + month - 1``): a cheap grouping key for a month."""
    t = _col(ts)
    return F.year(t) * F.lit(12) + F.month(t) - F.lit(1)


def month_sort_of_index(index: str | Column) -> Column:
    """``yyyy-MM`` of a ``month_index``; NULL with it."""
    i = _col(index)
    return F.concat(F.lpad(F.floor(i / 12).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad((i % 12 + 1).cast("string"), 2, "0"))


def month_label_of_index(index: str | Column) -> Column:
    """``MMM yyyy`` of a ``month_index``; NULL with it."""
    i = _col(index)
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(F.element_at(names, (i % 12 + 1).cast("int")), F.lit(" "),
                    F.lpad(F.floor(i / 12).cast("string"), 4, "0"))


def present(key: str | Column) -> Column:
    """An aggregate that is NULL exactly for the group whose ``key`` is NULL.

    Filtering groups on it drops the NULL-time group after aggregation. A
    filter on the grouping key itself would be pushed below the projection
    that parses the time, and Catalyst would then parse every row twice.
    """
    return F.max(_col(key)).alias("_present")


def with_parsed_time(df: DataFrame, column: str = "purchase_date", out: str = "_ts") -> DataFrame:
    """Add the parsed wall-clock time as its own column.

    Deriving several parts (year and month, weekday and hour) from one
    materialized column keeps Catalyst from inlining the parse into each part.
    """
    return df.withColumn(out, parse_wall_clock(column))
