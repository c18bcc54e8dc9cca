"""Audits and breakdowns of the ledger that the two reports do not show.

Ledger rows are summed per user (and the audit's own keys) before the user
dimension is joined, so a heavy account reaches the join as a handful of
rows and the join carries day-level data only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import day_of, in_period
from ..functions.money import DIAMONDS_PER_DOLLAR, diamond_dollars, is_settled
from .ledger import DIAMOND_ID_PREFIX, GIFT_SUBSCRIPTION, settled_diamond_legs
from .paydays import active_users


def excluded_revenue(ledger: DataFrame, users: DataFrame, as_of: str,
                     months: int = 3) -> DataFrame:
    """Ledger value the reports leave out, per day and first reason.

    Reasons in order: 'unknown_user' (no user row, NULL id included),
    'unsettled' (status not exactly COMPLETED or AUTHORIZED), 'terminated'
    (terminated not 0, NULL included).
    """
    settled = F.coalesce(is_settled("status"), F.lit(False))
    per_user = (ledger.filter(in_period("datecreated", as_of, months))
                .groupBy("userid", day_of("datecreated").alias("day"),
                         settled.alias("settled"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum("total_amountdollars").alias("dollars")))
    known = users.select("userid", "terminated", F.lit(True).alias("known"))
    rows = per_user.join(known, "userid", "left")
    reason = (F.when(F.col("known").isNull(), F.lit("unknown_user"))
              .when(~F.col("settled"), F.lit("unsettled"))
              .when(~F.coalesce(F.col("terminated") == 0, F.lit(False)), F.lit("terminated")))
    return (rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .groupBy("day", "reason")
            .agg(F.sum("n").alias("ledger_rows"),
                 F.sum("dollars").cast("double").alias("dollars"),
                 F.countDistinct("userid").alias("users")))


def gift_subscription_daily(gifts: DataFrame) -> DataFrame:
    """Gift subscription purchases per day and status, in diamonds and truncated dollars."""
    neg = -F.col("totaldiamonds")
    return (gifts.filter(F.col("type") == GIFT_SUBSCRIPTION)
            .groupBy(day_of("datecreated").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.countDistinct("userid").alias("buyers"),
                 F.sum(neg).alias("diamonds"),
                 F.sum(diamond_dollars("totaldiamonds").cast("long")).alias("dollars")))


def revenue_by_store(ledger: DataFrame, users: DataFrame, as_of: str,
                     months: int = 3) -> DataFrame:
    """Settled revenue per day, region and store channel (names compared exactly)."""
    per_user = (ledger.filter(in_period("datecreated", as_of, months) & is_settled("status"))
                .groupBy("userid", day_of("datecreated").alias("dt"), "storename")
                .agg(F.sum("total_amountdollars").alias("gross"),
                     F.sum("amountdollars").alias("cash"),
                     F.count(F.lit(1)).alias("n")))
    rows = per_user.join(active_users(users).select("userid", "locale"), "userid")
    return (rows.groupBy("dt", F.col("locale").alias("region"), "storename")
            .agg(F.sum("gross").cast("double").alias("gross"),
                 F.sum("cash").cast("double").alias("cash"),
                 F.countDistinct("userid").alias("payers"),
                 F.sum("n").alias("ledger_rows")))


def recipient_gross_daily(ledger: DataFrame, users: DataFrame, as_of: str,
                          months: int = 3) -> DataFrame:
    """Value of settled diamond spends each creator received per day from open accounts."""
    to = F.col("touserid")
    per_pair = (ledger.filter((F.col("diamond_sub_flag") == "non_diamond_sub")
                              & in_period("datecreated", as_of, months)
                              & is_settled("status") & to.isNotNull() & (to != 0))
                .groupBy("userid", "touserid", day_of("datecreated").alias("day"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum("total_amountdollars").alias("gross")))
    senders = active_users(users).select("userid")
    rows = per_pair.join(senders, "userid", "left_semi")
    return (rows.groupBy("day", "touserid")
            .agg(F.countDistinct("userid").alias("senders"),
                 F.sum("n").alias("spends"),
                 F.sum("gross").cast("double").alias("gross")))


def report_reconciliation(payers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Payers and revenue reports side by side per (dt, region); NULL region matches NULL."""
    p = payers.select(F.col("dt").alias("p_dt"), F.col("region").alias("p_region"),
                      "payers_gross", "payers", F.lit(True).alias("in_payers"))
    r = revenue.select(F.col("dt").alias("r_dt"), F.col("region").alias("r_region"),
                       "total_gross",
                       (F.col("external_payers") + F.col("interanl_payers")).alias("payer_days"),
                       F.lit(True).alias("in_revenue"))
    cond = (p["p_dt"] == r["r_dt"]) & p["p_region"].eqNullSafe(r["r_region"])
    both = p.join(r, cond, "full_outer")
    return both.select(
        F.coalesce("p_dt", "r_dt").alias("dt"),
        F.when(F.col("in_payers").isNotNull(), F.col("p_region"))
         .otherwise(F.col("r_region")).alias("region"),
        "payers_gross", "total_gross",
        (F.coalesce("total_gross", F.lit(0.0)) - F.coalesce("payers_gross", F.lit(0.0)))
        .alias("gross_diff"),
        "payers", "payer_days",
        F.coalesce("in_payers", F.lit(False)).alias("in_payers"),
        F.coalesce("in_revenue", F.lit(False)).alias("in_revenue"))


def diamond_truncation_loss(ledger_with_diamonds: DataFrame) -> DataFrame:
    """Dollars lost per day and ledger part by truncating diamonds to whole dollars.

    ``ledger_with_diamonds`` is the purchase ledger built with ``keep_diamonds``.
    """
    rows = ledger_with_diamonds.filter(F.col("leg_diamonds").isNotNull())
    trunc = F.sum(diamond_dollars("leg_diamonds").cast("long"))
    # Diamonds sum exactly as integers; one division gives the exact dollars.
    exact = F.sum(-F.col("leg_diamonds")).cast("double") / float(DIAMONDS_PER_DOLLAR)
    return (rows.groupBy(day_of("datecreated").alias("day"), "diamond_sub_flag")
            .agg(F.count(F.lit(1)).alias("legs"),
                 F.sum(-F.col("leg_diamonds")).alias("diamonds"),
                 trunc.alias("truncated_dollars"), exact.alias("exact_dollars"))
            .withColumn("loss", F.col("exact_dollars") - F.col("truncated_dollars")))


def diamond_match_audit(store: DataFrame, diamonds: DataFrame) -> DataFrame:
    """Store rows with a diamond id by day and by how many settled legs they matched.

    Legs are counted per id first, so each store row meets at most one row in
    the join and nothing fans out.
    """
    legs = (settled_diamond_legs(diamonds).groupBy("exttransactionid")
            .agg(F.count(F.lit(1)).alias("legs")))
    rows = (store.filter(F.col("exttransactionid").startswith(DIAMOND_ID_PREFIX))
            .select("exttransactionid", "amountdollars", day_of("datecreated").alias("day"))
            .join(legs, "exttransactionid", "left")
            .withColumn("settled_matches", F.coalesce("legs", F.lit(0)).cast("long")))
    return (rows.groupBy("day", "settled_matches")
            .agg(F.count(F.lit(1)).alias("store_rows"),
                 F.sum(F.greatest(F.lit(1), F.col("settled_matches"))).cast("long")
                 .alias("fanout_rows"),
                 F.sum("amountdollars").cast(T.DecimalType(28, 2)).alias("cash")))


def refund_audit(store: DataFrame, users: DataFrame) -> DataFrame:
    """Refunds (negative cash) per day, region and store, over all history.

    The ledger keeps only positive cash or diamond rows, so refunds never
    reduce report revenue; this shows what they amount to. Rows are summed
    per user first; unknown users keep a NULL region.
    """
    per_user = (store.filter((F.col("amountdollars") < 0) & F.col("datecreated").isNotNull())
                .groupBy("userid", day_of("datecreated").alias("day"), "storename")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(-F.col("amountdollars")).alias("d")))
    rows = per_user.join(users.select("userid", "locale"), "userid", "left")
    return (rows.groupBy("day", F.col("locale").alias("region"), "storename")
            .agg(F.sum("n").alias("refunds"),
                 F.sum("d").cast("double").alias("refund_dollars"),
                 F.countDistinct("userid").alias("users")))


# The audits above in SQL, as tests.

GIFT_SUBSCRIPTION_DAILY_SQL = """
SELECT CAST(datecreated AS DATE) AS day, status, count(*) AS purchases,
       count(DISTINCT userid) AS buyers, sum(-totaldiamonds) AS diamonds,
       sum((-totaldiamonds) // 10000) AS dollars
FROM diamond_transactions_est WHERE type = 'BUY_GIFT_SUBSCRIPTION' GROUP BY 1, 2
"""


DIAMOND_MATCH_AUDIT_SQL = """
WITH legs AS (
  SELECT exttransactionid, count(*) AS n FROM diamond_transactions
  WHERE status IN ('COMPLETED', 'AUTHORIZED') GROUP BY 1),
rows AS (
  SELECT CAST(st.datecreated AS DATE) AS day, coalesce(legs.n, 0) AS settled_matches,
         st.amountdollars
  FROM store_transaction st LEFT JOIN legs ON st.exttransactionid = legs.exttransactionid
  WHERE starts_with(st.exttransactionid, 'diamond'))
SELECT day, settled_matches, count(*) AS store_rows,
       sum(greatest(1, settled_matches)) AS fanout_rows, sum(amountdollars) AS cash
FROM rows GROUP BY 1, 2
"""

REFUND_AUDIT_SQL = """
SELECT CAST(st.datecreated AS DATE) AS day, u.locale AS region, st.storename,
       count(*) AS refunds, CAST(sum(-st.amountdollars) AS DOUBLE) AS refund_dollars,
       count(DISTINCT st.userid) AS users
FROM store_transaction st LEFT JOIN users_data u ON st.userid = u.userid
WHERE st.amountdollars < 0 AND st.datecreated IS NOT NULL
GROUP BY 1, 2, 3
"""
