"""Forecasting daily revenue per region from its recent days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date

RECENT_WEEKS = 26
# Share of the days left out of the mean at either end, so that a rare large
# purchase isn't expected again every day.
TRIMMED = 0.05


def revenue_forecast(revenue: DataFrame, as_of: str | _dt.date, days: int = 14,
                     weeks: int = RECENT_WEEKS) -> DataFrame:
    """``dt, region, forecast, low, high`` for the ``days`` days from ``as_of``.

    ``revenue`` holds ``dt``, ``region`` and ``total_gross``; a day without a
    row, or with NULL, had no revenue. The forecast is the trimmed mean of the
    last ``weeks`` weeks, or of the days since a younger region's first one.
    Weekdays made no difference on held-out days. ``low`` and ``high`` are the
    tenth and ninetieth percentile of the same days, so four days in five
    should lie between them. Days from ``as_of`` on are not read.
    """
    end = as_date(as_of)
    start = end - _dt.timedelta(weeks=weeks)
    past = revenue.filter(F.col("dt") < F.lit(end))
    # One row per region; a region holds one number for each recent day at most.
    recent = past.groupBy("region").agg(
        F.datediff(F.lit(end), F.greatest(F.min("dt"), F.lit(start))).alias("n"),
        F.collect_list(F.when(F.col("dt") >= F.lit(start), F.col("total_gross"))).alias("paid"))
    unpaid = F.array_repeat(F.lit(0.0), F.col("n") - F.size("paid"))
    series = recent.select("region", "n", F.sort_array(F.concat("paid", unpaid)).alias("gross"))
    cut = F.floor(F.col("n") * TRIMMED).cast("int")
    middle = F.slice("gross", cut + 1, F.col("n") - 2 * cut)
    mean = F.aggregate(middle, F.lit(0.0), lambda total, x: total + x) / F.size(middle)

    def at(share: float):
        return F.element_at("gross", F.round((F.col("n") - 1) * share).cast("int") + 1)

    ahead = F.sequence(F.lit(end), F.lit(end + _dt.timedelta(days=days - 1)))
    return (series.select("region", F.round(mean, 2).alias("forecast"), at(0.1).alias("p10"), at(0.9).alias("p90"))
            .select(F.explode(ahead).alias("dt"), "region", "forecast",
                    F.least("forecast", "p10").alias("low"), F.greatest("forecast", "p90").alias("high")))
