"""Revenue segments: crown levels, language markets and user segment days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.classify import crown_tier, language_market, resolve_crown_level, txn_type
from ..functions.dates import day_of, in_range, period
from ..functions.money import cents_sum, is_settled
from .ledger import purchase_ledger
from .paydays import active_users

SEGMENT_COLUMNS = ("day", "userid", "locale", "crown_level", "txn_type", "market",
                   "dollars", "payers_ct", "crown_tier")


def daily_crown_levels(goodies: DataFrame) -> DataFrame:
    """Highest crown level each gift sender showed on each day (-1 read as 0).

    NULL day or sender form groups of their own; NULL levels are skipped.
    Partial aggregation runs before the shuffle, so a prolific sender costs
    one row per task and day.
    """
    level = F.col("reserved_int_5")
    return (goodies
            .groupBy(day_of("datecreated").alias("day"), "fromuserid")
            .agg(F.max(F.when(level == -1, F.lit(0)).otherwise(level)).cast("int")
                 .alias("crown_levels")))


def user_market(users: DataFrame) -> DataFrame:
    """Language market of every user."""
    return users.select("userid", language_market().alias("market"))


def segment_rows(store: DataFrame, diamonds: DataFrame, gifts: DataFrame,
                 goodies: DataFrame, users: DataFrame, as_of: str,
                 months: int = 3, window: tuple | None = None) -> DataFrame:
    """User segment days with the inputs of the crown level kept.

    Settled ledger rows in the period (gifts of any status) are summed per
    user, day and transaction type first; the user, level and market joins
    then work on day-level rows. Level, market and locale depend only on
    (day, user), so this equals grouping by all six keys. ``window`` =
    (start, end) replaces the trailing period by days [start, end); a NULL
    start means all history.
    """
    if window is None:
        window = period(as_of, months)
    start, end = window
    ledger = purchase_ledger(store, diamonds, gifts)
    ledger = ledger.filter(in_range("datecreated", start, end) & is_settled("status"))
    sums = (ledger
            .groupBy("userid", day_of("datecreated").alias("day"),
                     txn_type().alias("txn_type"))
            .agg(F.sum("total_amountdollars").alias("dollars")))
    users_cols = active_users(users).select(
        "userid", "locale", "globalspenderrank", language_market().alias("market"))
    levels = daily_crown_levels(
        goodies.filter(in_range("datecreated", start, end))
    ).withColumnRenamed("fromuserid", "userid")
    rows = (sums.join(users_cols, "userid")
            .join(levels, ["day", "userid"], "left"))
    return rows.select(
        "day", "userid", "locale",
        resolve_crown_level("crown_levels", "globalspenderrank").alias("crown_level"),
        "txn_type", "market",
        F.col("dollars").cast("double").alias("dollars"),
        F.lit(1).cast("long").alias("payers_ct"),
        F.col("crown_levels").alias("daily_level"),
        "globalspenderrank",
    ).withColumn("crown_tier", crown_tier("crown_level"))


def user_segment_day(store: DataFrame, diamonds: DataFrame, gifts: DataFrame,
                     goodies: DataFrame, users: DataFrame, as_of: str,
                     months: int = 3, window: tuple | None = None) -> DataFrame:
    """Per user-day in the period: revenue by transaction type, crown level and tier, market."""
    return (segment_rows(store, diamonds, gifts, goodies, users, as_of, months, window)
            .select(*SEGMENT_COLUMNS))


def crown_level_source_mix(segments: DataFrame) -> DataFrame:
    """How often the crown level came from a same-day gift versus the profile rank.

    ``segments`` is the output of :func:`segment_rows`.
    """
    source = (F.when(F.col("daily_level").isNotNull(), F.lit("same_day"))
              .when(F.col("globalspenderrank").isNotNull(), F.lit("profile"))
              .otherwise(F.lit("none")))
    return (segments.withColumn("source", source)
            .groupBy("day", "crown_tier", "source")
            .agg(F.countDistinct(F.struct("userid", "locale")).alias("user_days"),
                 cents_sum("dollars").alias("dollars")))
