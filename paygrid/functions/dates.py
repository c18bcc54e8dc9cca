"""Reporting periods and header date normalization."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAILING_MONTHS = 3


def as_date(as_of: str | _dt.date) -> _dt.date:
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


def period_start(as_of: str | _dt.date, months: int = TRAILING_MONTHS) -> _dt.date:
    """First day of the month ``months`` months before ``as_of``."""
    d = as_date(as_of)
    index = d.year * 12 + (d.month - 1) - months
    return _dt.date(index // 12, index % 12 + 1, 1)


def period(as_of: str | _dt.date, months: int = TRAILING_MONTHS) -> tuple[_dt.date, _dt.date]:
    """The reporting period [start, as_of): whole trailing months plus month to date."""
    return period_start(as_of, months), as_date(as_of)


def in_period(col: str, as_of: str | _dt.date, months: int = TRAILING_MONTHS) -> Column:
    """``col`` (a date or timestamp) falls in the period of ``as_of``.

    The bounds are literals, so Catalyst folds them and the Parquet scan gets
    them as pushed filters on timestamp columns.
    """
    start, end = period(as_of, months)
    c = F.col(col)
    if col == "day" or col == "dt":
        return (c >= F.lit(start)) & (c < F.lit(end))
    start_ts = _dt.datetime.combine(start, _dt.time())
    end_ts = _dt.datetime.combine(end, _dt.time())
    return (c >= F.lit(start_ts).cast("timestamp_ntz")) & (c < F.lit(end_ts).cast("timestamp_ntz"))


def in_range(col: str, start: _dt.date | None, end: _dt.date) -> Column:
    """``col`` (a timestamp) lies on or after day ``start`` (if given) and before day ``end``."""
    end_ts = _dt.datetime.combine(end, _dt.time())
    cond = F.col(col) < F.lit(end_ts).cast("timestamp_ntz")
    if start is not None:
        start_ts = _dt.datetime.combine(start, _dt.time())
        cond = cond & (F.col(col) >= F.lit(start_ts).cast("timestamp_ntz"))
    return cond


def before(col: str, as_of: str | _dt.date) -> Column:
    """``col`` (a timestamp) lies before the day ``as_of``."""
    end_ts = _dt.datetime.combine(as_date(as_of), _dt.time())
    return F.col(col) < F.lit(end_ts).cast("timestamp_ntz")


def day_of(col: str) -> Column:
    """Calendar day of a timestamp without zone."""
    return F.to_date(F.col(col))


def month_of(col: str) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(col), "month")


# Header layouts, tried in order. Digits are ASCII only; ``\z`` anchors at the
# very end, since Java's ``$`` also matches before a trailing newline.
_YMD_DASH = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"        # yyyy-MM-dd
_YMD_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"   # yyyy/M/d
_XYY_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"   # M/d/yyyy or d/M/yyyy
_YMD_CJK = r"^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日\z"   # yyyy年M月d日
_YMD_LOOSE = r"^([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})\z"


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def _iso(y: Column, m: Column, d: Column) -> Column:
    return F.concat(y, F.lit("-"), F.lpad(m, 2, "0"), F.lit("-"), F.lpad(d, 2, "0"))


def normalize_date_text(col: str) -> Column:
    """Clean a header text to a ``yyyy-MM-dd`` key; first rule that applies.

    1. Empty stays empty.
    2. A real date as yyyy-MM-dd, yyyy/M/d, M/d/yyyy, d/M/yyyy or yyyy年M月d日,
       tried in that order, becomes yyyy-MM-dd (03/04/2024 is 4 March,
       13/04/2024 is 13 April).
    3. Year first with any mix of / and - is zero-padded without checking
       (2024/2/30 gives 2024-02-30).
    4. Year last with / is read first-second and padded unchecked
       (31/02/2024 gives 2024-31-02).
    5. Anything else is returned unchanged, untrimmed.
    """
    t = F.col(col)
    branches = []
    for pattern, order in ((_YMD_DASH, (1, 2, 3)), (_YMD_SLASH, (1, 2, 3)),
                           (_XYY_SLASH, (3, 1, 2)), (_XYY_SLASH, (3, 2, 1)),
                           (_YMD_CJK, (1, 2, 3))):
        iso = _iso(*(_group(t, pattern, i) for i in order))
        real = F.try_to_date(iso, "yyyy-MM-dd").isNotNull()
        branches.append((t.rlike(pattern) & real, iso))
    loose = tuple(_group(t, _YMD_LOOSE, i) for i in (1, 2, 3))
    branches.append((t.rlike(_YMD_LOOSE), _iso(*loose)))
    last = tuple(_group(t, _XYY_SLASH, i) for i in (3, 1, 2))
    branches.append((t.rlike(_XYY_SLASH), _iso(*last)))

    out = F.when(t == "", t)
    for cond, value in branches:
        out = out.when(cond, value)
    return out.otherwise(t)


def is_real_iso_date(col: str) -> Column:
    """``col`` is yyyy-MM-dd text naming a real calendar date.

    The strict date parser rejects impossible days such as 2024-02-30; the
    column is referenced only twice, so a large expression behind it stays
    small after Catalyst inlines it into filters.
    """
    t = F.col(col)
    return F.coalesce(t.rlike(_YMD_DASH) & F.try_to_date(t, "yyyy-MM-dd").isNotNull(),
                      F.lit(False))


def iso_text(col: str) -> Column:
    """A date rendered as its ``yyyy-MM-dd`` key."""
    return F.date_format(F.col(col), "yyyy-MM-dd")
