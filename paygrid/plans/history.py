"""A metrics history table: each run replaces its own period and keeps older history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import period_start
from ..sources.snapshots import latest_snapshot, next_snapshot

HISTORY_COLUMNS = ["report", "dt", "region", "metric", "value"]


def merge_run(history: DataFrame | None, run: DataFrame, reports: list[str],
              start) -> DataFrame:
    """History without the run's reports from ``start`` on, plus the run's rows."""
    new = run.select(*HISTORY_COLUMNS)
    if history is None:
        return new
    replaced = F.col("report").isin(*reports) & (F.col("dt") >= F.lit(start))
    return history.filter(~replaced).select(*HISTORY_COLUMNS).unionByName(new)


def upsert_history(spark: SparkSession, table: str, run: DataFrame, reports: list[str],
                   as_of: str, months: int = 3) -> DataFrame:
    """Merge one report-pack run for ``as_of`` into the history table at ``table``.

    The merged table is written as a new snapshot beside the one it reads,
    so a failed write leaves the old history intact. Rerunning the same
    upsert rewrites the same rows.
    """
    current = latest_snapshot(spark, table)
    history = spark.read.parquet(current) if current else None
    merged = merge_run(history, run, reports, period_start(as_of, months))
    target = next_snapshot(spark, table)
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*HISTORY_COLUMNS)


def read_history(spark: SparkSession, table: str) -> DataFrame | None:
    path = latest_snapshot(spark, table)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS) if path else None
