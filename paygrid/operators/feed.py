"""Metrics delivered by other reports: reading values and keeping the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import text_to_double

METRIC_KEY = ("report", "dt", "region", "metric")


def coerce_metrics(feed: DataFrame) -> DataFrame:
    """Every feed row with its value read as a double (bad values 0.0) and dt as a date."""
    return feed.select("report", F.to_date("dt").alias("dt"), "region", "metric",
                       text_to_double("value_text").alias("value"), "loaded_at")


def latest_per_key(values: DataFrame, keys=METRIC_KEY) -> DataFrame:
    """One row per key: the value of the latest ``loaded_at``; on a tie the larger value.

    ``max`` over a (loaded_at, value) struct picks that row in one hash
    aggregation with map-side partial results, so a key delivered a million
    times costs one row per task before the shuffle. NaN sorts largest, as
    Spark orders doubles. NULL region is a key value of its own.
    """
    best = F.max(F.struct("loaded_at", "value")).alias("best")
    return (values.groupBy(*keys).agg(best)
            .select(*keys, F.col("best.value").alias("value"),
                    F.col("best.loaded_at").alias("loaded_at")))


def dedupe_last_wins(feed: DataFrame) -> DataFrame:
    """The latest delivered value of each report metric per day and region."""
    values = coerce_metrics(feed).filter(F.col("dt").isNotNull())
    return latest_per_key(values)


# Oracle SQL for the two jobs above.
COERCE_METRICS_SQL = r"""
SELECT report, CAST(dt AS DATE) AS dt, region, metric,
  CASE
    WHEN regexp_full_match(value_text, '(?i)[+-]?(inf|infinity|nan)')
      THEN CAST(value_text AS DOUBLE)
    WHEN regexp_full_match(value_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND NOT isinf(TRY_CAST(value_text AS DOUBLE))
      THEN coalesce(TRY_CAST(value_text AS DOUBLE), 0.0)
    ELSE 0.0 END AS value,
  loaded_at
FROM report_feed
"""

DEDUPE_LAST_WINS_SQL = r"""
WITH c AS (""" + COERCE_METRICS_SQL + r""")
SELECT report, dt, region, metric, value, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY report, dt, region, metric
                               ORDER BY loaded_at DESC, value DESC) AS rn
  FROM c WHERE dt IS NOT NULL)
WHERE rn = 1
"""
