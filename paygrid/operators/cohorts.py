"""What payers are worth over months: by the month of their first payment, and from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_of
from ..functions.money import CENTS, cents_sum


def user_months(udr: DataFrame) -> DataFrame:
    """``userid, region, month, spend``: one row per user and calendar month with a pay day."""
    return (udr.groupBy("userid", F.col("locale").alias("region"), month_of("day").alias("month"))
            .agg(F.sum(F.col("gross_rev").cast(CENTS)).alias("spend")))


def _months_between(later: str, earlier: str) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def payer_cohort_value(udr: DataFrame) -> DataFrame:
    """Payers and spend of each cohort (month of the first pay day) and region, month by month.

    Months in which nobody of the cohort pays have no row; ``gross_to_date``
    runs over them. Users are summed per month before anything is sorted, and
    the running total works on one row per cohort, region and month.
    """
    by_user = Window.partitionBy("userid")
    months = user_months(udr).withColumn("cohort", F.min("month").over(by_user))
    totals = (months.groupBy("cohort", "region", _months_between("month", "cohort").alias("month_no"))
              .agg(F.count("*").alias("payers"), F.sum("spend").alias("spend")))
    cohort = Window.partitionBy("cohort", "region")
    return totals.select(
        "cohort", "region", "month_no",
        F.max(F.when(F.col("month_no") == 0, F.col("payers"))).over(cohort).alias("cohort_size"), "payers",
        F.col("spend").cast("double").alias("gross"),
        F.sum("spend").over(cohort.orderBy("month_no")).cast("double").alias("gross_to_date"))


def revenue_bridge(udr: DataFrame) -> DataFrame:
    """Each month's change in revenue per region, by what payers did.

    Opening revenue plus new, returned, expansion, contraction and lost gives
    the closing one. Every user month counts twice: as this month's spend, and
    as the opening of the next month, where it is lost if the user stays away.
    """
    own = Window.partitionBy("userid").orderBy("month")
    months = user_months(udr).select(
        "userid", "region", "month", F.coalesce("spend", F.lit(0).cast(CENTS)).alias("spend"))
    months = months.select("*", F.lag("month").over(own).alias("before"), F.lag("spend").over(own).alias("spent"),
                           F.lead("month").over(own).alias("after"))
    spend, following = F.col("spend"), F.add_months("month", 1)
    went_on = F.coalesce(_months_between("month", "before") == 1, F.lit(False))
    rise = F.when(went_on, spend - F.col("spent"))
    paid = months.select(
        "region", "month", F.lit(None).cast(CENTS).alias("opening"),
        F.when(F.col("before").isNull(), spend).alias("new_gross"),
        F.when(F.col("before").isNotNull() & ~went_on, spend).alias("returned"),
        F.when(rise > 0, rise).alias("expansion"), F.when(rise < 0, rise).alias("contraction"),
        F.lit(None).cast(CENTS).alias("lost"), spend.alias("closing"))
    nothing = F.lit(None).cast(CENTS)
    left = months.select(
        "region", following.alias("month"), spend.alias("opening"), nothing.alias("new_gross"),
        nothing.alias("returned"), nothing.alias("expansion"), nothing.alias("contraction"),
        F.when(~F.coalesce(F.col("after") == following, F.lit(False)), -spend).alias("lost"), nothing.alias("closing"))
    parts = ("opening", "new_gross", "returned", "expansion", "contraction", "lost", "closing")
    totals = paid.unionByName(left).groupBy("month", "region").agg(
        *[F.coalesce(cents_sum(p), F.lit(0.0)).alias(p) for p in parts], F.count("closing").alias("payers"))
    # The month after the last one with a payment isn't over for anyone.
    last = F.max(F.when(F.col("payers") > 0, F.col("month"))).over(Window.partitionBy(F.lit(1)))
    return totals.withColumn("last", last).filter("month <= last").select("month", "region", *parts)
