"""Keeping the stored payer report current when store rows arrive late.

A late payment changes its own day, and also the user's next pay day, whose
state depends on the one before. So the pay days of every user with new rows
are worked out twice, without and with the new rows, and only the difference
is added to the report. No other user's history is read again.

The report is kept as sums per day, region and state. Next to users and spend
they count the pay days whose spend is known, because a state without any has
no spend rather than 0, and differences alone couldn't tell.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..functions.dates import before
from ..functions.money import CENTS, is_settled
from ..operators.ledger import store_purchases
from ..operators.paydays import user_day_revenue, with_lifecycle
from ..sources import files
from ..sources.tables import Sources

STATES = ("reactivated", "continuing", "new")
KEYS = ("dt", "region", "state")
SUMS = ("users", "valued", "gross")


def state_sums(src: Sources, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``dt, region, state, users, valued, gross`` over all pay days before ``as_of``."""
    days = with_lifecycle(user_day_revenue(src.store, src.diamonds, src.gifts, src.users, until=as_of))
    return (days.groupBy(F.col("day").alias("dt"), F.col("locale").alias("region"), "state")
            .agg(F.count("*").alias("users"), F.count("gross_rev").alias("valued"),
                 F.coalesce(F.sum(F.col("gross_rev").cast(CENTS)), F.lit(0)).cast(CENTS).alias("gross")))


def added(*parts: DataFrame) -> DataFrame:
    """Sums of several tables of sums; those that come to nothing are left out."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    total = rows.groupBy(*KEYS).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in SUMS])
    return total.filter("users != 0 or valued != 0 or gross != 0")


def _kpis(counted: Column) -> list[Column]:
    """The report's columns from the sums for which ``counted`` holds."""
    def total(column: str, state: str | None) -> Column:
        chosen = counted if state is None else counted & (F.col("state") == state)
        return F.coalesce(F.sum(F.when(chosen, F.col(column))), F.lit(0))

    def gross(state: str | None) -> Column:
        return F.when(total("valued", state) > 0, total("gross", state).cast("double"))

    return ([total("users", s).alias(f"{s}_payers") for s in STATES] + [total("users", None).alias("payers")]
            + [gross(s).alias(f"{s}_payers_gross") for s in STATES] + [gross(None).alias("payers_gross")])


def payer_kpis(sums: DataFrame) -> DataFrame:
    """The payer report of stored sums."""
    return sums.groupBy("dt", "region").agg(*_kpis(F.lit(True)))


def restated(stored: DataFrame, difference: DataFrame) -> DataFrame:
    """The report's new rows for the days and regions that ``difference`` adds or alters."""
    rows = (stored.withColumn("is_stored", F.lit(True))
            .unionByName(difference.withColumn("is_stored", F.lit(False))))
    both = rows.groupBy("dt", "region").agg(
        F.struct(*_kpis(F.lit(True))).alias("now"), F.struct(*_kpis(F.col("is_stored"))).alias("then"))
    return both.filter(~F.col("now").eqNullSafe(F.col("then"))).select("dt", "region", "now.*")


def _once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, built and written only if no earlier run finished it."""
    if not files.committed(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def update_payers(spark: SparkSession, src: Sources, is_new: Column, out: str,
                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Bring the report stored below ``out`` up to date and return the rows that changed.

    ``is_new`` tells the store rows that arrived since the report was stored.
    Without a stored report, the one of all other rows is worked out first.
    ``out/stored`` keeps the sums before the update, ``out/changes`` the
    restated rows and ``out/updated`` the sums after it. Each is written once,
    so a stopped run goes on where it was and a rerun changes nothing.
    """
    old = ~F.coalesce(is_new, F.lit(False))
    stored = _once(spark, f"{out}/stored", lambda: state_sums(replace(src, store=src.store.filter(old)), as_of))

    def difference() -> DataFrame:
        counts = store_purchases(src.store.filter(~old)).filter(is_settled("status") & before("datecreated", as_of))
        users = counts.select("userid").distinct().checkpoint()
        mine = replace(src, store=src.store.withColumn("is_old", old).join(users, "userid", "left_semi").checkpoint(),
                       gifts=src.gifts.join(users, "userid", "left_semi"))
        without = state_sums(replace(mine, store=mine.store.filter("is_old")), as_of)
        return added(state_sums(mine, as_of), without.select(*KEYS, *[(-F.col(c)).alias(c) for c in SUMS]))

    change = _once(spark, f"{out}/difference", difference)
    changes = _once(spark, f"{out}/changes", lambda: restated(stored, change))
    _once(spark, f"{out}/updated", lambda: added(stored, change))
    return changes
