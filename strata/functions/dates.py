"""Date expressions.

Order-system dates are yyyyMMdd integers; they are converted from their digits
with integer arithmetic. Text dates use explicit Spark patterns, whose letters
differ from SQL date masks (``mm`` is minutes, ``MM`` is the month).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of

ISO_PATTERN = "yyyy-MM-dd"
DAY_MONTH_YEAR_PATTERN = "dd-MM-yyyy"


def _parse_int_date(c: Column) -> Column:
    """Date of a yyyyMMdd integer from its digits, NULL unless it is a real calendar day.

    Pure integer arithmetic and a month-length check; no string is formatted
    or parsed, which keeps the conversion cheap inside generated code. The
    date is only built inside the branches whose guards hold.
    """
    eight_digits = (c >= 10_000_000) & (c <= 99_999_999)
    year = F.floor(c / 10_000).cast("int")
    month = F.pmod(F.floor(c / 100), F.lit(100)).cast("int")
    day = F.pmod(c, F.lit(100)).cast("int")
    month_length = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(eight_digits & month.between(1, 12),
                  F.when(day.between(F.lit(1), month_length), F.make_date(year, month, day)))


def int_to_date_guarded(c: Column | str) -> Column:
    """yyyyMMdd integer to date; NULL when missing, <= 0, not 8 digits or not a calendar day."""
    return _parse_int_date(col_of(c))


def int_to_date_strict(c: Column | str, name: str | None = None) -> Column:
    """yyyyMMdd integer to date; NULL stays NULL and any other invalid value fails the job."""
    c = col_of(c)
    label = name or "date"
    failure = F.raise_error(F.concat(F.lit(f"invalid yyyyMMdd value in {label}: "), c.cast("string")))
    return F.coalesce(_parse_int_date(c), F.when(c.isNotNull(), failure.cast("date")))


def iso_text_to_date(c: Column | str) -> Column:
    """Text to date in ISO form after stripping spaces; anything else gives NULL.

    The value must be exactly four-digit year, two-digit month and day with
    dashes; looser forms that a lenient parser would accept are rejected.
    """
    t = F.trim(col_of(c))
    shaped = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(t, ISO_PATTERN))


def text_to_date(c: Column | str, pattern: str) -> Column:
    """Text to date with an explicit Spark pattern after stripping spaces; NULL if it does not parse."""
    return F.try_to_date(F.trim(col_of(c)), pattern)


def day_month_year(c: Column | str) -> Column:
    """Date written dd-MM-yyyy."""
    return F.date_format(col_of(c), DAY_MONTH_YEAR_PATTERN)


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(col_of(c), "month")


def full_years_between(born: Column | str, on: Column | str) -> Column:
    """Completed years from ``born`` to ``on``.

    A year counts once its anniversary is reached; a 29 February birthday is
    reached on 1 March in other years. Computed from month-day numbers, so no
    date arithmetic is needed.
    """
    born, on = col_of(born), col_of(on)
    years = F.year(on) - F.year(born)
    born_md = F.month(born) * 100 + F.dayofmonth(born)
    on_md = F.month(on) * 100 + F.dayofmonth(on)
    return years - F.when(on_md < born_md, 1).otherwise(0)


def whole_months_between(start_month: Column | str, month: Column | str) -> Column:
    """Calendar months from one month to another (both any day of their month)."""
    a, b = col_of(start_month), col_of(month)
    return (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))
