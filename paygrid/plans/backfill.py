"""History backfills written one month per partition, resumable after a stop.

Months whose partition already exists were committed by an earlier job and
are skipped. The remaining months are written a few at a time with dynamic
partition overwrite: each job replaces exactly its months, as a whole, at
job commit, so a stop mid-job leaves no half month behind and a rerun gives
the same rows with none twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..functions.dates import as_date
from ..operators.segments import user_segment_day
from ..sources import files
from ..sources.tables import Sources
from .payers import payers_full_history
from .revenue import segment_kpis

MONTHS_PER_JOB = 3
MONTH_COLUMN = "month"


def month_key(d: _dt.date) -> str:
    return f"{d.year:04d}-{d.month:02d}"


def month_starts(first: _dt.date, end: _dt.date) -> list[_dt.date]:
    """First days of the months from ``first``'s month up to the month holding ``end - 1 day``."""
    out, cur = [], _dt.date(first.year, first.month, 1)
    while cur < end:
        out.append(cur)
        cur = _dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out


def committed_months(spark: SparkSession, out: str) -> set[str]:
    prefix = f"{MONTH_COLUMN}="
    return {name[len(prefix):] for name in files.child_names(spark, out)
            if name.startswith(prefix)}


def earliest_day(frames: list[DataFrame], col: str = "datecreated") -> _dt.date | None:
    """Earliest calendar day in ``col`` over the given tables (one small aggregate each)."""
    lows = [r[0] for r in (df.agg(F.min(col)).first() for df in frames) if r[0] is not None]
    return min(lows).date() if lows else None


def write_months(spark: SparkSession, out: str, months: list[_dt.date], end: _dt.date,
                 build: Callable[[_dt.date, _dt.date], DataFrame],
                 per_job: int = MONTHS_PER_JOB) -> None:
    """Write missing months in groups; ``build(start, stop)`` gives rows for days in [start, stop)."""
    done = committed_months(spark, out)
    todo = [m for m in months if month_key(m) not in done]
    for i in range(0, len(todo), per_job):
        group = todo[i:i + per_job]
        last = group[-1]
        stop = min(_dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1), end)
        keys = [month_key(m) for m in group]
        rows = (build(group[0], stop)
                .withColumn(MONTH_COLUMN, F.date_format("dt", "yyyy-MM"))
                .filter(F.col(MONTH_COLUMN).isin(*keys)))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(MONTH_COLUMN).parquet(out))


def read_months(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(out).select(*columns)


def payers_backfill(spark: SparkSession, src: Sources, out: str,
                    as_of: str = DEFAULT_AS_OF) -> None:
    """Payer lifecycle KPIs for every day before ``as_of``, one partition per month.

    States need all history, so the user-day table is built once and
    checkpointed; each month group then only aggregates and writes.
    """
    end = as_date(as_of)
    first = earliest_day([src.store, src.gifts])
    if first is None:
        return
    months = month_starts(first, end)
    if not (set(map(month_key, months)) - committed_months(spark, out)):
        return
    kpis = payers_full_history(src, as_of).checkpoint()
    write_months(spark, out, months, end,
                 lambda start, stop: kpis.filter((F.col("dt") >= F.lit(start))
                                                 & (F.col("dt") < F.lit(stop))))


def revenue_backfill(spark: SparkSession, src: Sources, out: str,
                     as_of: str = DEFAULT_AS_OF) -> None:
    """Revenue segment KPIs for every day before ``as_of``, one partition per month.

    Revenue has no cross-day windows, so each month group reads only its own
    days: the date bounds reach the Parquet scans as pushed filters.
    """
    end = as_date(as_of)
    first = earliest_day([src.store, src.gifts])
    if first is None:
        return
    months = month_starts(first, end)

    def build(start: _dt.date, stop: _dt.date) -> DataFrame:
        segments = user_segment_day(src.store, src.diamonds, src.gifts, src.goodies,
                                    src.users, as_of, window=(start, stop))
        return segment_kpis(segments)

    write_months(spark, out, months, end, build)
