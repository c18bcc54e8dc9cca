"""When store rows reached the warehouse, and what came after a day's report was made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import TRAILING_MONTHS, day_of
from ..functions.money import cents_sum, is_settled
from .ledger import spread_id, store_part
from .paydays import active_users


def with_load_time(store: DataFrame, loads: DataFrame) -> DataFrame:
    """Store rows with ``loaded_at``, the earliest load of their external id; NULL without one."""
    first = loads.groupBy(F.col("exttransactionid").alias("load_id")).agg(F.min("loaded_at").alias("loaded_at"))
    return (store.withColumn("load_id", spread_id()).join(first, "load_id", "left").drop("load_id"))


def first_report_times(runs: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """``dt`` and ``first_report_at``: when a successful run first finished whose period held the day.

    A run for ``as_of`` covers the days from the first of the month ``months``
    months earlier up to the day before. Runs are reduced to one time per
    as_of day before their periods are laid out, so the number of sheets and
    reruns doesn't matter: each calendar day adds at most some 120 rows.
    """
    per_day = (runs.filter(F.col("status") == "SUCCESS")
               .groupBy(day_of("as_of").alias("as_of")).agg(F.min("finished_at").alias("finished_at")))
    start = F.trunc(F.add_months("as_of", -months), "month")
    covered = F.explode(F.sequence(start, F.date_sub("as_of", 1))).alias("dt")
    return per_day.select(covered, "finished_at").groupBy("dt").agg(F.min("finished_at").alias("first_report_at"))


def late_arrival_impact(store: DataFrame, loads: DataFrame, runs: DataFrame, diamonds: DataFrame,
                        users: DataFrame) -> DataFrame:
    """Per day: settled store revenue, and how much of it was loaded after the day's first report.

    Rows are summed per user, day and load time before the users are joined. A
    day that no successful run covers has no late revenue. Rows without a load
    entry count as untimed.
    """
    rows = store_part(with_load_time(store, loads), diamonds, keep=("loaded_at",))
    rows = rows.filter(is_settled("status") & F.col("datecreated").isNotNull())
    sums = (rows.groupBy("userid", day_of("datecreated").alias("dt"), "loaded_at")
            .agg(F.sum("total_amountdollars").alias("dollars"), F.count("*").alias("n")))
    known = sums.join(active_users(users).select("userid"), "userid", "left_semi")
    per_load = known.groupBy("dt", "loaded_at").agg(F.sum("dollars").alias("dollars"), F.sum("n").alias("n"))
    timed = per_load.join(first_report_times(runs), "dt", "left")
    late = F.coalesce(F.col("loaded_at") > F.col("first_report_at"), F.lit(False))

    def total(condition: Column) -> Column:
        return F.coalesce(cents_sum(F.when(condition, F.col("dollars"))), F.lit(0.0))

    return timed.groupBy("dt").agg(
        F.first("first_report_at").alias("first_report_at"), total(F.lit(True)).alias("revenue"),
        total(late).alias("late_revenue"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0).cast("long")).alias("late_rows"),
        total(F.col("loaded_at").isNull()).alias("untimed_revenue"))
