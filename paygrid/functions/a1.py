"""A1 notation: column letters and cell references.

Columns are bijective base 26: A=1 ... Z=26, AA=27, ZZ=702, AAA=703.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rightmost column a grid search looks at (ZZ).
LAST_SEARCH_COLUMN = 702

# A cell reference: capitals, then a row number, nothing else.
CELL_PATTERN = r"^([A-Z]+)([0-9]+)\z"
# A column range such as H:J.
COLUMN_RANGE_PATTERN = r"^([A-Z]+):([A-Z]+)\z"
# A rectangle such as H3:J40.
RECT_RANGE_PATTERN = r"^([A-Z]+)([0-9]+):([A-Z]+)([0-9]+)\z"

_MAX_LETTERS = 7  # enough for any int


def letters(col: Column | str) -> Column:
    """Column letters of a column number; empty for numbers below 1."""
    n = F.col(col) if isinstance(col, str) else col
    rest = n.cast("long")
    parts = []
    for _ in range(_MAX_LETTERS):
        # rest >= 1 still needs a letter: (rest - 1) % 26 names it, the quotient moves left.
        parts.insert(0, F.when(rest >= 1, F.char(F.lit(65) + (rest - 1) % 26)))
        rest = F.floor((rest - 1) / 26)
    return F.when(n.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws("", *parts))


def column_number(col: Column | str) -> Column:
    """Column number of capital letters (leftmost weighs most); NULL when empty."""
    s = F.col(col) if isinstance(col, str) else col
    folded = F.aggregate(F.split(s, ""), F.lit(0).cast("long"),
                         lambda acc, ch: acc * 26 + (F.ascii(ch) - 64))
    # Seven letters name every int; longer ones stay NULL before the fold can overflow.
    usable = s.isNotNull() & (F.length(s) >= 1) & (F.length(s) <= 7)
    return F.when(usable, folded).try_cast("int")


def cell_name(col_no: Column | str, row_no: Column | str) -> Column:
    """A1 name of a cell, such as L3."""
    r = F.col(row_no) if isinstance(row_no, str) else row_no
    return F.concat(letters(col_no), r.cast("string"))
