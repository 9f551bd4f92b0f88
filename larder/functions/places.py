"""Borough names, category lists and food-programme schedules as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Borough codes (the first two letters of an area code) and their canonical names.
BOROUGH_CODES = {"BX": "Bronx", "BK": "Brooklyn", "MN": "Manhattan", "QN": "Queens", "SI": "Staten Island"}

# Weekday codes, Monday first.
WEEK_DAYS = ["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"]
# Short day abbreviations accepted as a whole word, with their weekday index.
SHORT_DAYS = {"M": 0, "TU": 1, "W": 2, "WE": 2, "TH": 3, "F": 4, "SA": 5, "SU": 6}


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def area_borough(boro: Column, area_code: Column) -> Column:
    """The given borough trimmed, else the name for the area code's first two letters, else OTHER."""
    given = strip_ws(boro)
    codes = F.create_map(*[x for k, v in BOROUGH_CODES.items() for x in (F.lit(k), F.lit(v))])
    from_code = F.try_element_at(codes, F.upper(F.substring(area_code, 1, 2)))
    return F.when(given.isNotNull() & (given != ""), given).otherwise(F.coalesce(from_code, F.lit("OTHER")))


def canonical_borough(raw: Column) -> Column:
    """Borough code or name in any case and spacing -> canonical name; blank -> OTHER."""
    t = F.upper(strip_ws(raw))
    out = F.when(raw.isNull() | (t == ""), F.lit("OTHER"))
    for code, name in BOROUGH_CODES.items():
        out = out.when(t.isin(code, name.upper()), F.lit(name))
    return out.when(t.contains("STATEN"), F.lit("Staten Island")).otherwise(strip_ws(raw))


def category_set(raw: Column) -> Column:
    """Lower-cased comma list -> sorted distinct trimmed non-empty items; NULL -> []."""
    parts = F.transform(F.split(F.lower(F.coalesce(raw, F.lit(""))), ","), lambda x: strip_ws(x))
    return F.array_sort(F.array_distinct(F.filter(parts, lambda x: x != "")))


# Days, weeks of the month in brackets (optional) and hours of an upper-cased schedule.
SCHEDULE = r"(?s)^([A-Z,/\s-]+)(?:\(([^)]+)\))?\s+(\S.*)$"


def _weekday(words: Column) -> Column:
    """The number of the day that some words begin with (Monday is 0), or NULL."""
    first = F.regexp_extract(words, r"^\s*([A-Z]*)", 1)
    short = F.create_map(*[F.lit(x) for item in SHORT_DAYS.items() for x in item])
    long_ = F.create_map(*[F.lit(x) for n, day in enumerate(WEEK_DAYS) for x in (day, n)])
    return F.coalesce(F.try_element_at(short, first), F.try_element_at(long_, F.substring(first, 1, 3)))


def _open_on(tokens: Column, day: int) -> Column:
    """Whether any token, a day or a range of days, covers the day with this number."""

    def covers(token: Column) -> Column:
        ends = F.split(token, "-")
        opens, closes = _weekday(ends[0]), _weekday(F.element_at(ends, F.least(F.size(ends), F.lit(2))))
        # counted from the day a range opens, later days of the week come before it closes
        return F.coalesce(F.pmod(F.lit(day) - opens, F.lit(7)) <= F.pmod(closes - opens, F.lit(7)), F.lit(False))

    return F.exists(tokens, covers)


def schedule_columns(days: Column) -> dict[str, Column]:
    """days_list, weeks_list and hours_list parsed from a free-text schedule.

    Text that has no hours after its days gives three empty lists. Without weeks in brackets a
    programme is open in weeks 1 to 4.
    """
    text = F.translate(F.upper(days), "\u2013\u00a0", "- ")
    day_part, week_part, hour_part = (F.regexp_extract(text, SCHEDULE, n) for n in (1, 2, 3))
    tokens = F.split(day_part, "[,/]")
    open_days = F.array_compact(F.array(*[F.when(_open_on(tokens, n), F.lit(day)) for n, day in enumerate(WEEK_DAYS)]))
    weeks = F.transform(F.regexp_extract_all(week_part, F.lit("[0-9]+"), F.lit(0)), lambda n: n.try_cast("int"))
    every_week = F.sequence(F.lit(1), F.lit(4))
    spans = F.split(F.regexp_replace(F.translate(hour_part, "\u2014", "-"), r"\bTO\b", "-"), "[,&/;]")
    found = {
        "days_list": open_days,
        "weeks_list": F.when(F.size(weeks) > 0, weeks).otherwise(every_week),
        "hours_list": F.array_remove(F.transform(spans, strip_ws), ""),
    }
    return {name: F.when(text.rlike(SCHEDULE), c).otherwise(F.array()) for name, c in found.items()}
