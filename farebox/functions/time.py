"""Zone-free time expressions for transit readings.

Transit times are wall-clock values with no zone, so they are held as
``timestamp_ntz`` and every calculation below avoids the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year hour:minute:second followed by an AM or PM marker in any
# case.  Each number has 1 to 4 ASCII digits and may be preceded by spaces or
# tabs; whatever follows the marker is ignored.
TRANSIT_TIME = (
    r"^[ \t]*(\d{1,4})/[ \t]*(\d{1,4})/[ \t]*(\d{1,4}) [ \t]*(\d{1,4}):"
    r"[ \t]*(\d{1,4}):[ \t]*(\d{1,4}) ([AaPp][Mm])"
)

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def transit_time_parts(text: str | Column) -> Column:
    """The seven captured parts of a transit time as ``array<string>``
    (month, day, year, hour, minute, second, marker).  Text that does not
    start with a transit time gives ``[""]`` (NULL for NULL text), whose
    missing parts make :func:`lenient_timestamp` NULL."""
    matched = F.regexp_extract(_col(text), TRANSIT_TIME, 0)
    return F.split(F.regexp_replace(matched, TRANSIT_TIME, "$1/$2/$3/$4/$5/$6/$7"), "/", -1)


def lenient_timestamp(parts: str, floor_to_hour: bool = False) -> Column:
    """Build a ``timestamp_ntz`` from the parts column ``parts`` made by
    :func:`transit_time_parts`.

    The result starts at January 1 of the year and adds month - 1 months,
    day - 1 days, the hours (12 counts as 0, PM adds 12), minutes and
    seconds, so out-of-range parts roll over: February 30 is March 1 and
    13:00 PM is 01:00 on the next day.  With ``floor_to_hour`` minutes and
    seconds only contribute the whole hours they make up.
    """
    p = f"`{parts}`"
    hour_of_day = (
        f"(CASE WHEN TRY_CAST(get({p}, 3) AS INT) = 12 THEN 0 ELSE TRY_CAST(get({p}, 3) AS INT) END"
        f" + CASE WHEN upper(get({p}, 6)) = 'PM' THEN 12 ELSE 0 END)"
    )
    minute, second = f"TRY_CAST(get({p}, 4) AS INT)", f"TRY_CAST(get({p}, 5) AS INT)"
    if floor_to_hour:
        clock = f"make_dt_interval(TRY_CAST(get({p}, 1) AS INT) - 1, {hour_of_day} + ({minute} * 60 + {second}) div 3600, 0, 0)"
    else:
        clock = f"make_dt_interval(TRY_CAST(get({p}, 1) AS INT) - 1, {hour_of_day}, {minute}, {second})"
    start = f"try_make_timestamp_ntz(TRY_CAST(get({p}, 2) AS INT), 1, 1, 0, 0, 0)"
    months = f"make_ym_interval(0, TRY_CAST(get({p}, 0) AS INT) - 1)"
    return F.expr(f"{start} + {months} + {clock}")


def floor_hour(ts: str | Column) -> Column:
    """Drop minutes and seconds of a ``timestamp_ntz`` without rounding and
    without consulting the session time zone."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def service_date(ts: str | Column) -> Column:
    """Calendar date of a wall-clock ``timestamp_ntz``."""
    return _col(ts).cast("date")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a wall-clock ``timestamp_ntz``."""
    c = _col(ts)
    return F.make_date(F.year(c), F.month(c), F.lit(1))


def ntz_epoch_seconds(ts: str | Column) -> Column:
    """Seconds from 1970-01-01 00:00 to a wall-clock time, reading it as UTC."""
    c = _col(ts)
    return F.unix_date(c.cast("date")).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def instant_epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of an instant (``timestamp``)."""
    return F.unix_micros(_col(ts))


def utc_date(instant: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(instant)) / 86400).cast("int"))
