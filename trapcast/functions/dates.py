"""Date expressions: lenient parsing of feed dates, calendar fields and day shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with or without zero padding; 2019-7-4 and 2019-07-04 are the same day.
FEED_DATE_FORMAT = "yyyy-M-d"


def parse_feed_date(c: str | Column) -> Column:
    """Parse ``yyyy-M-d`` text; text that is not a valid calendar date gives null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(c, FEED_DATE_FORMAT)


def iso_weekday(d: Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return F.weekday(d) + 1


def iso_year(d: Column) -> Column:
    """The ISO-8601 week-numbering year: the year of the Thursday of the date's week."""
    return F.year(F.date_add(d, 4 - iso_weekday(d)))


def week_arithmetic_day_of_year(d: Column) -> Column:
    """Day of year computed from ISO weeks: ``1 + dWeekday + 7 dWeek`` against 1 January.

    It equals the true day of the year only when 1 January falls in ISO week 1 of the same
    year; for example 2011-07-01 gives -182. Kept for models trained with this field.
    """
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    return (
        F.lit(1)
        + (iso_weekday(d) - iso_weekday(jan1))
        + F.lit(7) * (F.weekofyear(d) - F.weekofyear(jan1))
    )


def calendar_columns(d: str | Column, week_arithmetic: bool = False) -> dict[str, Column]:
    """Year, month, day, day of year and ISO week of a date column."""
    d = F.col(d) if isinstance(d, str) else d
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_year": week_arithmetic_day_of_year(d) if week_arithmetic else F.dayofyear(d),
        "week": F.weekofyear(d),
    }


def shift_days(d: str | Column, k: int | Column) -> Column:
    """The date plus ``k`` calendar days, across month and year ends."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_add(d, k if isinstance(k, Column) else F.lit(k))


def in_season(d: Column, start: tuple[int, int], end: tuple[int, int]) -> Column:
    md = F.month(d) * 100 + F.dayofmonth(d)
    return md.between(start[0] * 100 + start[1], end[0] * 100 + end[1])


def whole_days_between(later_ts: Column, earlier_date: Column) -> Column:
    """Calendar day of a timestamp minus a date, in whole days."""
    return F.datediff(F.to_date(later_ts), earlier_date)
