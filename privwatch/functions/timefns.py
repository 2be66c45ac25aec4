"""Date and time helpers shared by the reports.

All audit times are ``timestamp_ntz`` in one reporting zone (UTC), and the
reference time ``as_of`` is a literal of the same type, read once per run so
that every report of a run agrees.  Each helper is a plain Column expression,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolve_as_of(as_of: _dt.datetime | _dt.date | str | None = None) -> _dt.datetime:
    """The reference time of a run: ``as_of`` if given, else now (UTC), read once."""
    if as_of is None:
        return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(as_of, str):
        return _dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return as_of
    return _dt.datetime(as_of.year, as_of.month, as_of.day)


def as_of_lit(as_of: _dt.datetime) -> Column:
    """``as_of`` as a ``timestamp_ntz`` literal."""
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``.

    Midnights crossed, so 23:00 to 01:00 the next day is 1.  NULL in, NULL out.
    """
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def ago(ts: Column | str, as_of: _dt.datetime) -> Column:
    """``'<n> days ago'``, n = :func:`days_between` ``ts`` and ``as_of``; always plural."""
    return F.concat(days_between(ts, as_of_lit(as_of)).cast("string"), F.lit(" days ago"))


def add_months_keep_time(ts: Column | str, months: int) -> Column:
    """``ts`` plus ``months`` calendar months, keeping the time of day.

    The day is clipped to the target month's length, and a month's last day
    maps to the target month's last day (29 Feb + 6 months is 31 Aug).
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    shifted = F.timestamp_add("MONTH", F.lit(months), ts)
    to_month_end = F.datediff(F.last_day(shifted), F.to_date(shifted))
    return F.when(
        F.to_date(ts) == F.last_day(ts), F.timestamp_add("DAY", to_month_end, shifted)
    ).otherwise(shifted)


def millis_text(ts: Column | str) -> Column:
    """``'YYYY-MM-DD HH:MM:SS.mmm'`` for a ``timestamp_ntz``, NULL for NULL.

    Built from the cast text rather than ``date_format`` so that no zone rule
    can move a wall-clock time.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    s = ts.cast("string")
    return F.concat(F.substring(s, 1, 19), F.lit("."), F.rpad(F.substring(s, 21, 3), 3, "0"))


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour holding the ``timestamp_ntz`` value ``ts``.

    Built from the value's own fields, so no session zone (or its
    daylight-saving gaps) can move it.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )

