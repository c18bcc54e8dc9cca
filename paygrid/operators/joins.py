"""Joins whose result is a product by definition."""

from __future__ import annotations

from pyspark.sql import DataFrame


def pair_with_all(left: DataFrame, names: DataFrame) -> DataFrame:
    """Every row of ``left`` with every row of ``names``.

    Used only where each sheet gets a row for each report. Neither side has a
    size limit; the planner picks how to form the pairs.
    """
    return left.crossJoin(names)
