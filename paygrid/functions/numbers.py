"""Reading delivered metric text as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text is a decimal number: optional sign, digits with an optional point
# and fraction (or a point and digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Whole text is infinity or not-a-number, any case, optional sign.
SPECIAL_PATTERN = r"(?i)^[+-]?(inf|infinity|nan)\z"


def text_to_double(col: str) -> Column:
    """Metric text as a double; anything unreadable is 0.0.

    Numbers beyond the double range, NULL, empty text, padded text, thousands
    separators, booleans and trailing type letters all give 0.0. The pattern
    guard runs first because a plain cast would accept ``' 1 '`` or ``'1d'``.
    """
    t = F.col(col)
    parsed = t.try_cast("double")
    number = t.rlike(NUMBER_PATTERN)
    special = t.rlike(SPECIAL_PATTERN)
    lowered = F.lower(t)
    special_value = (F.when(lowered.contains("nan"), F.lit(float("nan")))
                     .when(t.startswith("-"), F.lit(float("-inf")))
                     .otherwise(F.lit(float("inf"))))
    value = (F.when(special, special_value)
             .when(number & (F.abs(parsed) != float("inf")), parsed))
    return F.coalesce(value, F.lit(0.0))
