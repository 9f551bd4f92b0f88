"""Calendar columns: weekday features and observed US federal holidays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed-date federal holidays as (month, day, first year observed): New Year's Day,
# Juneteenth (from 2021), Independence Day, Veterans Day, Christmas Day.
FIXED_HOLIDAYS = [(1, 1, None), (6, 19, 2021), (7, 4, None), (11, 11, None), (12, 25, None)]


def weekday0(d: Column) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(d)


def calendar_columns(d: Column) -> dict[str, Column]:
    """dow (Monday 0), is_weekend, ISO week number and month of a date column."""
    dow = weekday0(d)
    return {
        "dow": dow.cast("int"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
        "weekofyear": F.weekofyear(d).cast("int"),
        "month": F.month(d).cast("int"),
    }


def _is_fixed_holiday(d: Column) -> Column:
    cond = F.lit(False)
    for month, day, since in FIXED_HOLIDAYS:
        hit = (F.month(d) == month) & (F.dayofmonth(d) == day)
        if since is not None:
            hit = hit & (F.year(d) >= since)
        cond = cond | hit
    return cond


def is_observed_holiday(d: Column) -> Column:
    """1 on observed US federal holidays and the day after Thanksgiving, else 0.

    A fixed holiday on Saturday is observed on the Friday before and one on Sunday on
    the Monday after; only the observed day is flagged.
    """
    dow = weekday0(d)
    month = F.month(d)
    dom = F.dayofmonth(d)
    fixed = (
        (_is_fixed_holiday(d) & (dow < 5))
        | ((dow == 4) & _is_fixed_holiday(F.date_add(d, 1)))
        | ((dow == 0) & _is_fixed_holiday(F.date_sub(d, 1)))
    )
    monday = dow == 0
    floating = (
        (monday & (month == 1) & dom.between(15, 21) & (F.year(d) >= 1986))  # Martin Luther King Jr. Day
        | (monday & (month == 2) & dom.between(15, 21))  # Washington's Birthday
        | (monday & (month == 5) & (dom >= 25))  # Memorial Day
        | (monday & (month == 9) & (dom <= 7))  # Labor Day
        | (monday & (month == 10) & dom.between(8, 14))  # Columbus Day
        | ((dow == 3) & (month == 11) & dom.between(22, 28))  # Thanksgiving
        | ((dow == 4) & (month == 11) & dom.between(23, 29))  # the Friday after Thanksgiving
    )
    return F.when(fixed | floating, 1).otherwise(0).cast("int")


def date_range(df_with_bounds: DataFrame, start: str, end: str, name: str = "date") -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive, for a one-row bounds table."""
    return df_with_bounds.select(F.explode(F.sequence(F.col(start), F.col(end))).alias(name))
