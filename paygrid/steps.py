"""The steps inside the two reports and the grid refresh, each runnable on its own.

The reports are built from small steps: filters on the raw tables, the
joins that bring in diamond legs, users and daily crown levels, the per-user
pay-day windows, and the aggregates that make up each report's columns.
Every function here runs one step over the raw tables under ``root`` and
returns its rows, so a step can be inspected, tested or reused without
running the whole report. They share the operators the reports use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import DEFAULT_AS_OF
from .functions import classify
from .functions.dates import day_of, in_period, iso_text
from .functions.money import is_settled
from .operators import ledger, paydays, segments
from .plans.payers import PAYERS_METRICS, payers_report
from .plans.refresh import GridRefresh, grid_metrics
from .plans.revenue import REVENUE_METRICS, revenue_report
from .sources.tables import REPORT_SOURCES, load, read_table

# ---------------------------------------------------------------- sources and filters


def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    """Each source table read with its declared schema: rows, columns and filled cells per table."""
    frames = []
    for name in REPORT_SOURCES:
        df = read_table(spark, root, name)
        filled = reduce(Column.__add__, [F.count(c) for c in df.columns])
        frames.append(df.agg(F.count(F.lit(1)).alias("rows"), filled.alias("filled")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(len(df.columns)).alias("columns"), "filled"))
    return reduce(DataFrame.unionByName, frames)


def filter_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Store rows that paid cash or carry a diamond id."""
    return ledger.store_purchases(read_table(spark, root, "store_transaction"))


def filter_gift_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Gift subscription events of any status, as the revenue report takes them."""
    gifts = read_table(spark, root, "diamond_transactions_est")
    return gifts.filter(F.col("type") == ledger.GIFT_SUBSCRIPTION)


def _ledger_users(spark: SparkSession, root: str, how: str) -> DataFrame:
    src = load(spark, root, grids=False)
    rows = ledger.purchase_ledger(src.store, src.diamonds, src.gifts)
    users = src.users.select("userid", "locale", "language", "country", "globalspenderrank",
                             "terminated")
    return rows.join(users, "userid", how)


def filter_settled_active(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows with a paid status of open accounts (unknown users drop out)."""
    rows = _ledger_users(spark, root, "left")
    return rows.filter(is_settled("status") & (F.col("terminated") == 0))


def filter_trailing_months(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ledger rows from the first of the month three months back up to as_of."""
    src = load(spark, root, grids=False)
    rows = ledger.purchase_ledger(src.store, src.diamonds, src.gifts)
    return rows.filter(in_period("datecreated", as_of))


def classify_txn_type(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger row with its transaction type: internal without cash, else external."""
    src = load(spark, root, grids=False)
    rows = ledger.purchase_ledger(src.store, src.diamonds, src.gifts)
    return rows.withColumn("txn_type", classify.txn_type())


def bucket_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger row with its calendar day and the day's yyyy-MM-dd key."""
    src = load(spark, root, grids=False)
    rows = ledger.purchase_ledger(src.store, src.diamonds, src.gifts)
    return (rows.withColumn("day", day_of("datecreated"))
            .withColumn("day_key", iso_text("day")))


# ---------------------------------------------------------------- joins


def join_diamond_leg(spark: SparkSession, root: str) -> DataFrame:
    """Store purchases paired with every settled diamond leg of their id."""
    src = load(spark, root, grids=False)
    return ledger.store_part(src.store, src.diamonds, keep_diamonds=True)


def join_users_left(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows with the user's attributes; unknown users keep NULLs."""
    return _ledger_users(spark, root, "left")


def join_users_inner(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of known users with their attributes."""
    return _ledger_users(spark, root, "inner")


def join_daily_level(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Segment rows of the period with that day's gift crown level, if any."""
    src = load(spark, root, grids=False)
    rows = segments.segment_rows(src.store, src.diamonds, src.gifts, src.goodies, src.users,
                                 as_of)
    return rows.select("day", "userid", "locale", "txn_type", "daily_level",
                       "globalspenderrank")


def resolve_crown_level(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Segment rows of the period with the level the revenue report uses."""
    rows = join_daily_level(spark, root, as_of)
    return rows.withColumn("crown_level",
                           classify.resolve_crown_level("daily_level", "globalspenderrank"))


def classify_crown_tier(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Segment rows of the period with their crown level and tier."""
    return resolve_crown_level(spark, root, as_of).withColumn(
        "crown_tier", classify.crown_tier("crown_level"))


def join_bindings(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each grid binding with every metric row it names (report, region and metric exactly)."""
    src = load(spark, root)
    refresh = GridRefresh(grid_metrics(src, as_of), src.layouts, src.cells)
    return refresh.bindings.join(refresh.metrics, ["report", "region", "metric"]).select(
        "sheet_id", "row_no", "report", "region", "metric", "dt", "value")


# ---------------------------------------------------------------- pay days


def _udr(spark: SparkSession, root: str) -> DataFrame:
    src = load(spark, root, grids=False)
    return paydays.user_day_revenue(src.store, src.diamonds, src.gifts, src.users)


def agg_user_day(spark: SparkSession, root: str) -> DataFrame:
    """Gross, cash and diamond revenue per user and pay day."""
    return _udr(spark, root).select("day", "userid", "locale", "gross_rev", "external_rev",
                                    "internal_rev")


def _neighbour(spark: SparkSession, root: str, column: str) -> DataFrame:
    return _udr(spark, root).select("day", "userid", "locale", column)


def previous_pay_day(spark: SparkSession, root: str) -> DataFrame:
    """Each user's previous pay day, over all history."""
    return _neighbour(spark, root, "previous_gross_pay_day")


def next_pay_day(spark: SparkSession, root: str) -> DataFrame:
    """Each user's next pay day, over all history."""
    return _neighbour(spark, root, "next_gross_pay_day")


def previous_external_pay_day(spark: SparkSession, root: str) -> DataFrame:
    """The previous pay day if that day had cash, else NULL (one row back, no skipping)."""
    return _neighbour(spark, root, "previous_external_pay_day")


def next_external_pay_day(spark: SparkSession, root: str) -> DataFrame:
    """The next pay day if that day has cash, else NULL (one row ahead, no skipping)."""
    return _neighbour(spark, root, "next_external_pay_day")


def day_gap(spark: SparkSession, root: str) -> DataFrame:
    """Whole days from each pay day's previous pay day."""
    return (_udr(spark, root)
            .select("day", "userid", "locale", "previous_gross_pay_day",
                    F.datediff("day", "previous_gross_pay_day").alias("gap_days")))


# ---------------------------------------------------------------- report columns


def _payers_columns(spark: SparkSession, root: str, as_of: str, cols: list[str]) -> DataFrame:
    report = payers_report(load(spark, root, grids=False), as_of)
    return report.select("dt", "region", *cols)


def agg_lifecycle_counts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """User-days per lifecycle state, per day and region."""
    return _payers_columns(spark, root, as_of, list(PAYERS_METRICS[:3]))


def agg_distinct_payers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct paying users per day and region."""
    return _payers_columns(spark, root, as_of, ["payers"])


def agg_lifecycle_gross(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Spend per lifecycle state and overall, per day and region."""
    return _payers_columns(spark, root, as_of, list(PAYERS_METRICS[4:]))


def _revenue_columns(spark: SparkSession, root: str, as_of: str, cols: list[str]) -> DataFrame:
    report = revenue_report(load(spark, root, grids=False), as_of)
    return report.select("dt", "region", *cols)


def agg_segment_revenue(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue overall, by transaction type and by crown tier, per day and region."""
    return _revenue_columns(spark, root, as_of, list(REVENUE_METRICS[:7]))


def agg_segment_payers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Payer counts by transaction type and by crown tier, per day and region."""
    return _revenue_columns(spark, root, as_of, list(REVENUE_METRICS[7:]))


def classify_language_market(spark: SparkSession, root: str) -> DataFrame:
    """Users with their language, country and market."""
    users = read_table(spark, root, "users_data")
    return users.select("userid", "language", "country",
                        classify.language_market().alias("market"))
