"""Date arithmetic, calendar attributes and relative periods as Column expressions.

Three week conventions coexist and are kept apart: Sunday-to-Saturday weeks
(``week_start``, ``datediff(..., 'week')``), ISO Monday weeks (``iso_*``,
``n_weeks_ago``) and seven-day blocks from 1 January (``week_of_year``).
Everything here is a native Spark expression evaluated inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUB_DAY = {"hour": 3600, "minute": 60, "second": 1}


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, (dt.date, dt.datetime)):
        return F.lit(x)
    return F.col(x)


def dateadd(datepart: str, interval, column) -> Column:
    """Add ``interval`` date parts; month arithmetic clamps to month end."""
    n = interval if isinstance(interval, Column) else F.lit(interval)
    return F.timestamp_add(datepart, n, _c(column).cast("timestamp_ntz"))


def week_start(column) -> Column:
    """Sunday on or before the date."""
    d = _c(column).cast("date")
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_end(column) -> Column:
    """Saturday on or after the date."""
    return F.date_add(week_start(column), 6)


def iso_week_start(column) -> Column:
    """Monday on or before the date."""
    return F.trunc(_c(column).cast("date"), "week")


def iso_week_end(column) -> Column:
    return F.date_add(iso_week_start(column), 6)


def iso_week_of_year(column) -> Column:
    return F.weekofyear(_c(column).cast("date"))


def week_of_year(column) -> Column:
    """Seven-day blocks counted from 1 January (not ISO, not Sunday-aligned)."""
    return (F.floor((F.dayofyear(_c(column).cast("date")) - 1) / 7) + 1).cast("int")


def datediff(first, second, datepart: str) -> Column:
    """Number of ``datepart`` boundaries crossed from ``first`` to ``second``.

    31 January to 1 February is one month; weeks are Sunday-based and the
    count is the true number of Sunday boundaries in either direction.
    """
    a, b = _c(first), _c(second)
    if datepart == "year":
        return F.year(b) - F.year(a)
    if datepart == "quarter":
        return (F.year(b) - F.year(a)) * 4 + F.quarter(b) - F.quarter(a)
    if datepart == "month":
        return (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)
    if datepart == "week":
        return (F.datediff(week_start(b), week_start(a)) / 7).cast("int")
    if datepart == "day":
        return F.datediff(b.cast("date"), a.cast("date"))
    if datepart in _SUB_DAY or datepart in ("millisecond", "microsecond"):
        unit = datepart
        ta = F.date_trunc(unit, a.cast("timestamp_ntz")).cast("timestamp_ntz")
        tb = F.date_trunc(unit, b.cast("timestamp_ntz")).cast("timestamp_ntz")
        return F.timestamp_diff(unit.upper(), ta, tb)
    raise ValueError(f"unsupported datepart: {datepart}")


def date_trunc(datepart: str, column) -> Column:
    """Start of the period (ISO weeks start on Monday), as a wall-clock timestamp."""
    return F.date_trunc(datepart, _c(column).cast("timestamp_ntz")).cast("timestamp_ntz")


def last_day(column, datepart: str = "month") -> Column:
    """Last date of the month, quarter or year."""
    d = _c(column).cast("date")
    months = {"month": 1, "quarter": 3, "year": 12}[datepart]
    start = F.date_trunc(datepart, d.cast("timestamp_ntz")).cast("date")
    return F.date_sub(F.add_months(start, months), 1)


def n_days_ago(n: int, date=None) -> Column:
    return F.date_sub(_c(date).cast("date") if date is not None else F.current_date(), n)


def n_days_away(n: int, date=None) -> Column:
    return F.date_add(_c(date).cast("date") if date is not None else F.current_date(), n)


def yesterday(date=None) -> Column:
    return n_days_ago(1, date)


def tomorrow(date=None) -> Column:
    return n_days_away(1, date)


def round_timestamp(column) -> Column:
    """Nearest midnight; noon rounds up."""
    ts = _c(column).cast("timestamp_ntz")
    return F.date_trunc("day", ts + F.make_interval(hours=F.lit(12))).cast("timestamp_ntz")


def day_of_week(column, isoweek: bool = True) -> Column:
    """ISO weekday (Monday = 1) by default, else Sunday = 1."""
    d = _c(column).cast("date")
    return (F.weekday(d) + 1) if isoweek else F.dayofweek(d)


def day_name(column, short: bool = True) -> Column:
    return F.date_format(_c(column).cast("date"), "EEE" if short else "EEEE")


def month_name(column, short: bool = True) -> Column:
    return F.date_format(_c(column).cast("date"), "MMM" if short else "MMMM")


def date_part(datepart: str, column) -> Column:
    return F.date_part(F.lit(datepart), _c(column))


# ---------------------------------------------------------------- relative periods

def now(tz: str | None = None, as_of=None) -> Column:
    """Current wall-clock time in ``tz`` (UTC when none), or the given as-of time."""
    # As text, a wall-clock time does not depend on the machine's own zone.
    given = as_of.isoformat(" ") if isinstance(as_of, dt.datetime) else as_of
    base = F.lit(given).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), base) if tz else base


def current_timestamp_in_utc() -> Column:
    return F.localtimestamp()


def day_of_month(column) -> Column:
    return F.dayofmonth(_c(column).cast("date"))


def day_of_year(column) -> Column:
    return F.dayofyear(_c(column).cast("date"))


def today(as_of=None, tz: str | None = None) -> Column:
    """The as-of date, or the current date when none is given.

    With ``tz`` the as-of time is UTC and the date is that zone's. The functions
    below take such a date as their ``as_of``, and then follow the local calendar.
    """
    if tz:
        return now(tz, as_of).cast("date")
    return F.lit(as_of).cast("date") if as_of is not None else F.current_date()


def n_weeks_ago(n: int, as_of=None) -> Column:
    """Monday of the ISO week n weeks before today."""
    return F.trunc(F.date_sub(today(as_of), 7 * n), "week")


def n_weeks_away(n: int, as_of=None) -> Column:
    return F.trunc(F.date_add(today(as_of), 7 * n), "week")


def last_week(as_of=None) -> Column:
    return n_weeks_ago(1, as_of)


def next_week(as_of=None) -> Column:
    return n_weeks_away(1, as_of)


def n_months_ago(n: int, as_of=None) -> Column:
    """First day of the month n months before today."""
    return F.trunc(F.add_months(today(as_of), -n), "month")


def n_months_away(n: int, as_of=None) -> Column:
    return F.trunc(F.add_months(today(as_of), n), "month")


def last_month(as_of=None) -> Column:
    return n_months_ago(1, as_of)


def next_month(as_of=None) -> Column:
    return n_months_away(1, as_of)


def last_month_name(short: bool = True, as_of=None) -> Column:
    return month_name(last_month(as_of), short)


def last_month_number(as_of=None) -> Column:
    return F.month(last_month(as_of))


def next_month_name(short: bool = True, as_of=None) -> Column:
    return month_name(next_month(as_of), short)


def next_month_number(as_of=None) -> Column:
    return F.month(next_month(as_of))


def periods_since(column, period_name: str = "day", as_of=None) -> Column:
    """Age of a row in boundaries crossed up to the as-of time."""
    current = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    return datediff(column, current, period_name)


# ---------------------------------------------------------------- table jobs

def calendar_columns(d: Column) -> list[Column]:
    """The 35 columns of the date dimension for a date column ``d``."""
    pyoy = F.date_sub(d, 364)
    prior_year = F.add_months(d, -12)
    quarter_start = F.date_trunc("quarter", d.cast("timestamp_ntz")).cast("date")
    return [
        d.alias("date_day"),
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        prior_year.alias("prior_year_date_day"),
        pyoy.alias("prior_year_over_year_date_day"),
        day_of_week(d).alias("day_of_week"),
        day_name(d, short=False).alias("day_of_week_name"),
        day_name(d).alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        week_start(d).alias("week_start_date"),
        week_end(d).alias("week_end_date"),
        week_start(pyoy).alias("prior_year_week_start_date"),
        week_end(pyoy).alias("prior_year_week_end_date"),
        week_of_year(d).alias("week_of_year"),
        iso_week_start(d).alias("iso_week_start_date"),
        iso_week_end(d).alias("iso_week_end_date"),
        iso_week_start(pyoy).alias("prior_year_iso_week_start_date"),
        iso_week_end(pyoy).alias("prior_year_iso_week_end_date"),
        iso_week_of_year(d).alias("iso_week_of_year"),
        week_of_year(pyoy).alias("prior_year_week_of_year"),
        iso_week_of_year(pyoy).alias("prior_year_iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        month_name(d, short=False).alias("month_name"),
        month_name(d).alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(prior_year, "month").alias("prior_year_month_start_date"),
        F.last_day(prior_year).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        quarter_start.alias("quarter_start_date"),
        F.date_sub(F.add_months(quarter_start, 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("year_end_date"),
    ]


def add_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Reporting calendar attributes of a date column."""
    d = F.col(date_col)
    return df.select(
        "*",
        day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        month_name(d).alias("month_name"),
        F.dayofyear(d).alias("day_of_year"),
        week_start(d).alias("week_start"),
        week_end(d).alias("week_end"),
        week_of_year(d).alias("week_of_year"),
        iso_week_start(d).alias("iso_week_start"),
        iso_week_of_year(d).alias("iso_week_of_year"),
    )


def label_relative_periods(df: DataFrame, date_col: str, as_of: dt.date | Column) -> DataFrame:
    """Flag rows as yesterday, last ISO week and last month relative to ``as_of``."""
    d = F.col(date_col)
    now = today(as_of)
    return df.select(
        "*",
        (d == yesterday(now)).alias("is_yesterday"),
        ((d >= last_week(as_of)) & (d < F.trunc(now, "week"))).alias("is_last_week"),
        ((d >= last_month(as_of)) & (d < F.trunc(now, "month"))).alias("is_last_month"),
        F.datediff(now, d).alias("days_ago"),
    )
