"""Time expressions over epoch milliseconds, independent of the session zone.

Days, hours and bands are computed with integer arithmetic on UTC epoch
milliseconds, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000

WORKING = "working"
LIVING = "living"


def ms_of_day(ms: Column) -> Column:
    """Milliseconds after UTC midnight (0 .. 86_399_999)."""
    return F.pmod(ms, F.lit(DAY_MS))


def second_of_day(ms: Column) -> Column:
    return F.floor(ms_of_day(ms) / F.lit(1000)).cast("long")


def utc_day_number(ms: Column) -> Column:
    return ((ms - ms_of_day(ms)) / F.lit(DAY_MS)).cast("int")


def utc_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(utc_day_number(ms))


def utc_hour(ms: Column) -> Column:
    return (F.floor(ms_of_day(ms) / F.lit(HOUR_MS))).cast("int")


def hour_start(ms: Column) -> Column:
    """Epoch milliseconds truncated to the UTC hour, as a timestamp."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(HOUR_MS)))


def utc_month(ms: Column) -> Column:
    """'YYYY-MM' of the UTC date."""
    d = utc_date(ms)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def time_of_day(ms: Column, tz: str = "UTC") -> Column:
    """Clock time ``HH:mm:ss`` of epoch milliseconds in zone ``tz``."""
    return F.date_format(F.from_utc_timestamp(F.timestamp_millis(ms), tz), "HH:mm:ss")


def working_band(ms: Column, start_s: int, end_s: int) -> Column:
    """True when the UTC time of day, to the second, lies in [start, end)."""
    m = ms_of_day(ms)
    return (m >= F.lit(start_s * 1000)) & (m < F.lit(end_s * 1000))


def band_of(ms: Column, start_s: int, end_s: int) -> Column:
    """'working' inside [start, end), 'living' for the rest of the day."""
    return F.when(working_band(ms, start_s, end_s), F.lit(WORKING)).otherwise(F.lit(LIVING))


def literal_bands(ms: Column, start_s: int, end_s: int) -> Column:
    """Bands of the legacy rules, as an array (a row may be in 0, 1 or 2).

    working keeps clock times from start to end inclusive, to the second;
    living keeps 00:00:00 up to start inclusive. The start second is in both,
    times after the end second are in neither.
    """
    s = second_of_day(ms)
    return F.filter(
        F.array(
            F.when((s >= start_s) & (s <= end_s), F.lit(WORKING)),
            F.when(s <= start_s, F.lit(LIVING)),
        ),
        lambda b: b.isNotNull(),
    )


def utc_date_of(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return utc_date(F.unix_millis(ts))


def utc_hour_start_of(ts: Column) -> Column:
    """A timestamp truncated to the UTC hour, whatever the session zone."""
    return hour_start(F.unix_millis(ts))
