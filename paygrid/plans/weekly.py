"""Both reports by ISO week: money summed over the days, payers counted once a week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..operators.paydays import payer_lifecycle_days, user_day_revenue
from ..operators.segments import user_segment_day
from ..sources.tables import Sources
from .pack import to_metrics
from .payers import PAYERS_METRICS, lifecycle_kpis
from .revenue import PAYER_COUNTS, REVENUE_METRICS, segment_kpis

STATES = {"reactivated_payers": "reactivated", "continuing_payers": "continuing", "new_payers": "new"}


def _is_money(metric: str) -> bool:
    return metric.endswith(("_gross", "_rev"))


def _weekly(days: DataFrame, name: str, kpis: DataFrame, metrics: tuple[str, ...],
            holds: dict[str, Column]) -> DataFrame:
    """Metrics of one report: money from ``kpis``, and users for whom a condition holds on any day.

    Each user is reduced to one row per week first, so nobody's days meet in
    one place and no set of users is built.
    """
    users = days.groupBy("day", "locale", "userid").agg(
        *[F.max(F.coalesce(held, F.lit(False))).alias(m) for m, held in holds.items()])
    counts = users.groupBy(F.col("day").alias("dt"), F.col("locale").alias("region")).agg(
        *[F.count_if(m).alias(m) for m in holds])
    return to_metrics(kpis, name, filter(_is_money, metrics)).unionByName(to_metrics(counts, name, holds))


def weekly_report_pack(src: Sources, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``report, dt, region, metric, value`` by week, ``dt`` being its Monday.

    Days outside the period don't count, so the first and the last week may be
    partial. A user in two states or tiers in a week counts once in each.
    """
    week = F.trunc("day", "week")
    udr = user_day_revenue(src.store, src.diamonds, src.gifts, src.users, until=as_of)
    days = payer_lifecycle_days(udr, as_of).withColumn("day", week)
    segments = user_segment_day(src.store, src.diamonds, src.gifts, src.goodies, src.users, as_of
                                ).withColumn("day", week)
    states = {m: F.col("state") == s for m, s in STATES.items()} | {"payers": F.lit(True)}
    splits = {m: F.col(column) == value for m, (value, column) in PAYER_COUNTS.items()}
    return (_weekly(days, "payers", lifecycle_kpis(days), PAYERS_METRICS, states)
            .unionByName(_weekly(segments, "revenue", segment_kpis(segments), REVENUE_METRICS, splits)))
