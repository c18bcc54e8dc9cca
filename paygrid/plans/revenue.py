"""Revenue segment report: revenue and payers by funding type and crown tier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..functions.dates import as_date
from ..functions.money import cents_sum
from ..operators.segments import user_segment_day
from ..sources.tables import Sources

REVENUE_METRICS = ("total_gross", "external_rev", "internal_rev", "golden_crown_rev",
                   "pla_crown_rev", "red_crown_rev", "no_crown_rev", "external_payers",
                   "interanl_payers", "golden_payers", "pla_payers", "red_payers",
                   "no_crown_payers")

# Split value -> the column holding it. ``interanl_payers`` keeps its established
# spelling so existing grid bindings still match.
_SPLITS = (
    ("external", "txn_type"), ("internal", "txn_type"),
    ("golden", "crown_tier"), ("pla", "crown_tier"), ("red", "crown_tier"),
    ("no_crown", "crown_tier"),
)
_REV_NAMES = {"external": "external_rev", "internal": "internal_rev",
              "golden": "golden_crown_rev", "pla": "pla_crown_rev",
              "red": "red_crown_rev", "no_crown": "no_crown_rev"}
_PAYER_NAMES = {"external": "external_payers", "internal": "interanl_payers",
                "golden": "golden_payers", "pla": "pla_payers", "red": "red_payers",
                "no_crown": "no_crown_payers"}

# Payer metric -> the split value it counts and the column holding that.
PAYER_COUNTS = {_PAYER_NAMES[value]: (value, column) for value, column in _SPLITS}


def _split_sum(cond: Column, value: str) -> Column:
    """Sum of ``value`` over rows in the split, 0 for others, NULLs skipped."""
    return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0)))


def _split_cents(cond: Column, value: str) -> Column:
    """Exact money sum of ``value`` over rows in the split, 0 for others, as a double."""
    return cents_sum(F.when(cond, F.col(value)).otherwise(F.lit(0)))


def segment_kpis(segments: DataFrame) -> DataFrame:
    """Revenue and payer splits per (dt, region) from user segment days."""
    revs = [_split_cents(F.col(c) == n, "dollars").alias(_REV_NAMES[n])
            for n, c in _SPLITS]
    payers = [_split_sum(F.col(c) == n, "payers_ct").cast("long").alias(_PAYER_NAMES[n])
              for n, c in _SPLITS]
    return (segments.groupBy(F.col("day").alias("dt"), F.col("locale").alias("region"))
            .agg(cents_sum("dollars").alias("total_gross"), *revs, *payers))


def revenue_report(src: Sources, as_of: str = DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Daily revenue and payer KPIs per region for the trailing months plus month to date.

    Every input is filtered to the period before any join, so the scans of
    the transaction and gift tables carry the date bounds as pushed filters.
    """
    segments = user_segment_day(src.store, src.diamonds, src.gifts, src.goodies,
                                src.users, as_of, months)
    return segment_kpis(segments)


def revenue_full_history(src: Sources, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The revenue report for every day before ``as_of``."""
    return segment_kpis(user_segment_day(src.store, src.diamonds, src.gifts, src.goodies, src.users, as_of,
                                         window=(None, as_date(as_of))))


def revenue_by_market(segments: DataFrame) -> DataFrame:
    """Revenue and payers per day, region and language market."""
    ttype = F.col("txn_type")
    return (segments.groupBy(F.col("day").alias("dt"), F.col("locale").alias("region"), "market")
            .agg(cents_sum("dollars").alias("revenue"),
                 _split_cents(ttype == "external", "dollars").alias("external_rev"),
                 _split_cents(ttype == "internal", "dollars").alias("internal_rev"),
                 F.countDistinct("userid").alias("payers"),
                 F.sum("payers_ct").alias("payer_days")))
