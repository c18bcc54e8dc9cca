"""Approximate payer counts and spend quantiles, mergeable across partitions.

Both aggregates build small fixed-size summaries per task and merge them
after the shuffle, so a region holding a third of all users costs no more
than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_of
from ..functions.money import CENTS, cents_sum

# HyperLogLog precision: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def daily_payer_sketches(udr: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day and region: a HyperLogLog sketch of payers and exact gross.

    Sketches of several days merge with ``hll_union_agg`` into exact-size
    estimates for any longer period, which is what dashboards roll up.
    """
    return (udr.groupBy(F.col("day").alias("dt"), F.col("locale").alias("region"))
            .agg(F.hll_sketch_agg("userid", lg_k).alias("payers_sketch"),
                 F.sum(F.col("gross_rev").cast(CENTS)).alias("gross")))


def approx_daily_payers(udr: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct payers per day and region, with exact gross."""
    return daily_payer_sketches(udr, lg_k).select(
        "dt", "region", F.hll_sketch_estimate("payers_sketch").alias("payers_approx"),
        F.col("gross").cast("double").alias("gross"))


def payer_sketch_rollup(udr: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct payers per month and region, by merging daily sketches.

    A user paying on many days of a month counts once; the merge never
    revisits user ids, so a month costs as much as its days' sketches.
    """
    daily = daily_payer_sketches(udr, lg_k)
    return (daily.groupBy(month_of("dt").alias("month"), "region")
            .agg(F.hll_union_agg("payers_sketch").alias("sketch"),
                 cents_sum("gross").alias("gross"),
                 F.count(F.lit(1)).alias("active_days"))
            .select("month", "region", F.hll_sketch_estimate("sketch").alias("payers_approx"),
                    "gross", "active_days"))


def user_spend_quantiles(udr: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of monthly spend per user, by region."""
    spend = (udr.groupBy("userid", month_of("day").alias("month"),
                         F.col("locale").alias("region"))
             .agg(cents_sum("gross_rev").alias("spend"))
             .filter(F.col("spend").isNotNull()))
    qs = F.percentile_approx("spend", [0.5, 0.9, 0.99], accuracy)
    return (spend.groupBy("month", "region")
            .agg(F.count(F.lit(1)).alias("users"), qs.alias("q"))
            .select("month", "region", "users", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))
