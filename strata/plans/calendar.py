"""Generated tables: integer series, date spines, date dimensions, fiscal calendars.

Sizes follow the calendar, not the data: a spine is generated with
``spark.range`` (distributed over tasks) from bounds computed as one small
aggregate. Fiscal attributes follow from each date alone, without a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import dates as D


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Integers 1..n as ``generated_number``; empty for n < 1."""
    return spark.range(1, max(int(upper_bound), 0) + 1).select(F.col("id").alias("generated_number"))


def _parts_between(start: dt.date, end: dt.date, datepart: str) -> int:
    if datepart == "day":
        return (end - start).days
    if datepart == "week":
        return (end - start).days // 7
    months = (end.year - start.year) * 12 + end.month - start.month
    if datepart == "month":
        return months
    if datepart == "quarter":
        return months // 3
    if datepart == "year":
        return end.year - start.year
    raise ValueError(f"unsupported datepart: {datepart}")


def add_parts(day: dt.date, datepart: str, n: int) -> dt.date:
    """``day`` shifted by n date parts; month arithmetic clamps to month end."""
    if datepart == "day":
        return day + dt.timedelta(days=n)
    if datepart == "week":
        return day + dt.timedelta(weeks=n)
    months = {"month": 1, "quarter": 3, "year": 12}[datepart] * n
    y, m = divmod(day.year * 12 + day.month - 1 + months, 12)
    last = (dt.date(y + (m + 1) // 12, (m + 1) % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m + 1, min(day.day, last))


def date_spine(spark: SparkSession, datepart: str, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """``date_<datepart>`` = start + i parts for every part before ``end_date`` (excluded)."""
    n = max(_parts_between(start_date, end_date, datepart), 0)
    col = F.timestamp_add(datepart, F.col("id"), F.lit(start_date).cast("timestamp_ntz")).cast("date")
    spine = spark.range(n).select(col.alias(f"date_{datepart}"))
    return spine.where(F.col(f"date_{datepart}") < F.lit(end_date))


def base_dates(spark: SparkSession, start_date: dt.date | None = None, end_date: dt.date | None = None,
               n_dateparts: int | None = None, datepart: str = "day",
               as_of: dt.date | None = None) -> DataFrame:
    """Spine as timestamps, for given bounds or from today - n parts up to tomorrow."""
    if start_date is None or end_date is None:
        today = as_of or dt.date.today()
        end_date = today + dt.timedelta(days=1)
        start_date = add_parts(today, datepart, -(n_dateparts or 0))
    spine = date_spine(spark, datepart, start_date, end_date)
    return spine.select(F.col(f"date_{datepart}").cast("timestamp_ntz").alias(f"date_{datepart}"))


def date_dimension(spark: SparkSession, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """The 35-column calendar for [start_date, end_date)."""
    days = date_spine(spark, "day", start_date, end_date)
    return days.select(*D.calendar_columns(F.col("date_day")))


def _closing_day(year: Column, month: int, week_start_day: int) -> Column:
    """Last day of the fiscal year that closes around the end of ``month`` of a calendar year.

    It is the week's last day nearest to the month's end, at most three days
    before or after it.
    """
    month_end = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    # Days since the last week ended; weekday() counts from Monday = 0.
    over = F.pmod(F.weekday(month_end) - F.lit(week_start_day - 2), F.lit(7))
    return F.date_add(month_end, F.when(over <= 3, -over).otherwise(7 - over).cast("int"))


def fiscal_year_dates(dates: DataFrame, year_end_month: int = 12, week_start_day: int = 1,
                      shift_year: int = 1) -> DataFrame:
    """52/53-week fiscal years over a date dimension.

    A fiscal year closes with the week that ends nearest to the end of
    ``year_end_month`` and is numbered calendar year - ``shift_year``; the next
    one starts the day after. ``week_start_day`` uses ISO weekdays (Monday =
    1). Each day gets its year bounds, week bounds and week number in the year,
    all from its own date. Only fiscal years that ``dates`` covers as a whole
    are returned.
    """
    day, year = F.col("date_day"), F.year("date_day")
    closings = [_closing_day(year + k, year_end_month, week_start_day) for k in (-2, -1, 0, 1)]
    # The year a day belongs to closes on the first closing day that is not before it.
    number = F.when(day <= closings[1], year - 1).when(day <= closings[2], year).otherwise(year + 1)
    start = F.when(day <= closings[1], closings[0]).when(day <= closings[2], closings[1]).otherwise(closings[2])
    end = F.when(day <= closings[1], closings[1]).when(day <= closings[2], closings[2]).otherwise(closings[3])
    since = F.datediff(day, start) - 1
    covered = dates.agg(F.min("date_day").alias("first"), F.max("date_day").alias("last"))
    whole = (start >= covered.select("first").scalar()) & (end <= covered.select("last").scalar())
    return dates.where(whole).select(
        day, (number - shift_year).alias("fiscal_year_number"), F.date_add(start, 1).alias("fiscal_year_start_date"),
        end.alias("fiscal_year_end_date"), F.date_sub(day, since % 7).alias("week_start_date"),
        F.date_add(day, 6 - since % 7).alias("week_end_date"),
        (F.floor(since / 7) + 1).cast("int").alias("fiscal_week_of_year"))


def fiscal_periods(dates: DataFrame, year_end_month: int = 12, week_start_day: int = 1,
                   shift_year: int = 1) -> DataFrame:
    """4-5-4 fiscal periods and quarters on top of :func:`fiscal_year_dates`.

    A quarter has 13 weeks: four in its first period, five in its second and
    four in its third. A 53rd week extends the year's last period.
    """
    years = fiscal_year_dates(dates, year_end_month, week_start_day, shift_year)
    week = F.col("fiscal_week_of_year") - 1
    quarter = F.least(F.floor(week / 13), F.lit(3)).cast("int")
    within = week - quarter * 13
    period = F.when(within < 4, 0).when(within < 9, 1).otherwise(2)
    first = F.when(within < 4, 0).when(within < 9, 4).otherwise(9)
    return years.select(
        "date_day", "fiscal_year_number", "week_start_date", "week_end_date", "fiscal_week_of_year",
        (within - first + 1).cast("int").alias("fiscal_week_of_period"),
        (quarter * 3 + period + 1).alias("fiscal_period_number"),
        (quarter + 1).alias("fiscal_quarter_number"), (period + 1).alias("fiscal_period_of_quarter"))
