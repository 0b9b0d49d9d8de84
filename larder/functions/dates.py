"""Calendar expressions shared by the dimensions, facts and reports.

Conventions: the day key is ``year*10000 + month*100 + day`` (a NULL date gives a
NULL key), weeks are ISO-8601, weekdays run from Monday = 1 to Sunday = 7, and the
year of a day is its calendar year.  ``iso_week_year`` gives the ISO week-numbering
year, which differs from the calendar year around New Year (2021-01-01 is in week 53
of 2020), so weekly reports group by that pair.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_key(day: Column | str) -> Column:
    d = F.col(day) if isinstance(day, str) else day
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def iso_week(day: Column | str) -> Column:
    return F.weekofyear(day).cast("int")


def iso_week_year(day: Column | str) -> Column:
    d = F.col(day) if isinstance(day, str) else day
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_weekday(day: Column | str) -> Column:
    return (F.weekday(day) + 1).cast("int")


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from the month of ``earlier`` to the month of ``later``."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))
