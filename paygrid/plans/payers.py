"""Payer lifecycle report: new, continuing and reactivated payers per day and region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..functions.classify import CONTINUING_GAP_DAYS
from ..functions.money import cents_sum
from ..operators.paydays import payer_lifecycle_days, user_day_revenue, with_lifecycle
from ..sources.tables import Sources

PAYERS_METRICS = ("reactivated_payers", "continuing_payers", "new_payers", "payers",
                  "reactivated_payers_gross", "continuing_payers_gross",
                  "new_payers_gross", "payers_gross")


def lifecycle_kpis(lifecycle: DataFrame) -> DataFrame:
    """Counts and spend per (dt, region) and lifecycle state.

    ``payers`` counts distinct users; a user has one row per day and region,
    so a plain count is that distinct count without a second aggregation.
    Per-state spend is NULL when the state has no rows or only NULL values.
    """
    state = F.col("state")

    def gross(name: str) -> DataFrame:
        return cents_sum(F.when(state == name, F.col("gross_rev"))).alias(f"{name}_payers_gross")

    return (lifecycle.groupBy(F.col("day").alias("dt"), F.col("locale").alias("region"))
            .agg(F.count_if(state == "reactivated").alias("reactivated_payers"),
                 F.count_if(state == "continuing").alias("continuing_payers"),
                 F.count_if(state == "new").alias("new_payers"),
                 F.count("userid").alias("payers"),
                 gross("reactivated"), gross("continuing"), gross("new"),
                 cents_sum("gross_rev").alias("payers_gross")))


def payers_report(src: Sources, as_of: str = DEFAULT_AS_OF, months: int = 3,
                  gap: int = CONTINUING_GAP_DAYS) -> DataFrame:
    """Daily payer lifecycle KPIs per region for the trailing months plus month to date.

    Pay days come from all history before ``as_of`` so that a user's first pay
    day ever is the one called new.
    """
    udr = user_day_revenue(src.store, src.diamonds, src.gifts, src.users, until=as_of)
    days = payer_lifecycle_days(udr, as_of, months, gap)
    return lifecycle_kpis(days)


def payers_full_history(src: Sources, as_of: str = DEFAULT_AS_OF,
                        gap: int = CONTINUING_GAP_DAYS) -> DataFrame:
    """The payers report for every day before ``as_of`` (unsorted)."""
    udr = user_day_revenue(src.store, src.diamonds, src.gifts, src.users, until=as_of)
    return lifecycle_kpis(with_lifecycle(udr, gap))
