"""Column helpers for text, numbers, dates and row hashes.

Everything returns a ``Column`` built from Spark's own functions, so expressions stay
inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(column: str | Column, sep: str, names: Sequence[str]) -> list[Column]:
    """Split on a literal separator and name the parts; a missing part is NULL, extra parts are dropped."""
    parts = F.split(col_of(column), re.escape(sep))
    return [F.get(parts, i).alias(name) for i, name in enumerate(names)]


def row_hash(cols: Sequence[str | Column], sep: str = "") -> Column:
    """Lowercase hex MD5 of the trimmed values joined by ``sep``; NULL counts as empty text."""
    pieces = [F.coalesce(F.trim(col_of(c).cast("string")), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *pieces))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``a / NULLIF(b, 0)``: NULL when the denominator is zero or NULL."""
    return F.try_divide(col_of(numerator), col_of(denominator))


def percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator * 100`` rounded half away from zero."""
    return F.round(numerator / denominator * F.lit(100.0), places)


def year_quarter(date_col: str | Column) -> tuple[Column, Column]:
    """Calendar year and a ``Q1``..``Q4`` label of a date."""
    d = col_of(date_col)
    return F.year(d), F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, counting second boundaries crossed."""
    s = F.date_trunc("second", col_of(start)).cast("timestamp_ntz")
    e = F.date_trunc("second", col_of(end)).cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", s, e)


def truncate_time(unit: str, column: str | Column) -> Column:
    """``DATE_TRUNC`` that keeps a zone-free timestamp zone-free."""
    return F.date_trunc(unit, col_of(column)).cast("timestamp_ntz")


def is_integer_text(column: str | Column) -> Column:
    """True when the trimmed text is an optionally signed run of digits."""
    return F.trim(col_of(column)).rlike(r"^[+-]?[0-9]+$")


def integer_from_text(column: str | Column) -> Column:
    """The trimmed text as a long when it is an integer literal that fits one, else NULL."""
    t = F.trim(col_of(column))
    return F.when(is_integer_text(t), t.try_cast("bigint"))


def decimal_from_text(column: str | Column, precision: int = 28, scale: int = 6) -> Column:
    """Decimal text as an exact decimal, so sums do not depend on row order."""
    return col_of(column).cast(f"decimal({precision},{scale})")


def as_timestamp(value: datetime | date | str) -> Column:
    """A zone-free timestamp literal."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    elif isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")


def as_date(value: datetime | date | str) -> Column:
    if isinstance(value, str):
        value = date.fromisoformat(value[:10])
    elif isinstance(value, datetime):
        value = value.date()
    return F.lit(value)


def to_datetime(value: datetime | date | str) -> datetime:
    if isinstance(value, str):
        return datetime.fromisoformat(value)
    if isinstance(value, datetime):
        return value
    return datetime(value.year, value.month, value.day)


def minus_months(value: datetime, months: int) -> datetime:
    """Calendar month arithmetic that keeps the time of day and clamps to the month's last day."""
    month_index = value.year * 12 + value.month - 1 - months
    year, month = divmod(month_index, 12)
    month += 1
    next_first = date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - timedelta(days=1)).day
    return value.replace(year=year, month=month, day=min(value.day, last_day))


def midnight(value: datetime | date) -> datetime:
    return datetime(value.year, value.month, value.day)
