"""Row classifications used by the reports, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Languages that are their own market.
OWN_MARKET_LANGUAGES = ("en", "es", "de", "tr")
# Countries of the Gulf market for Arabic speakers.
GULF_COUNTRIES = ("SA", "AE", "KW")
# Countries of the North African / diaspora market for French and Arabic speakers.
NA_COUNTRIES = ("MA", "DZ", "CH", "US", "ES", "IT", "GB", "CA", "FR")

# Crown tiers by lowest level: golden from 11, pla from 6, red from 1, none at 0.
CROWN_TIERS = (("golden", 11), ("pla", 6), ("red", 1), ("no_crown", 0))

# A pay day at most this many days after the previous one is "continuing".
CONTINUING_GAP_DAYS = 7


def language_market(language: str = "language", country: str = "country") -> Column:
    """Market from language and country; first match wins, text compared exactly."""
    lang, ctry = F.col(language), F.col(country)
    return (F.when(lang.isin(*OWN_MARKET_LANGUAGES), lang)
            .when((lang == "ar") & ctry.isin(*GULF_COUNTRIES), F.lit("mena-gulf"))
            .when(lang.isin("fr", "ar") & ctry.isin(*NA_COUNTRIES), F.lit("mena-na"))
            .when(lang == "ar", F.lit("mena-other"))
            .otherwise(F.lit("other")))


def resolve_crown_level(daily_level: str, profile_rank: str) -> Column:
    """That day's level if known, else the profile rank floored at 0, else NULL."""
    rank = F.col(profile_rank)
    return F.coalesce(F.col(daily_level),
                      F.when(rank <= 0, F.lit(0)).otherwise(rank)).cast("int")


def crown_tier(level: str = "crown_level") -> Column:
    """Tier name of a crown level; NULL or negative levels have no tier."""
    lvl = F.col(level)
    return (F.when(lvl >= 11, F.lit("golden"))
            .when((lvl >= 6) & (lvl < 11), F.lit("pla"))
            .when((lvl >= 1) & (lvl < 6), F.lit("red"))
            .when(lvl == 0, F.lit("no_crown")))


def txn_type(amountdollars: str = "amountdollars") -> Column:
    """'internal' when no cash was paid, else 'external' (NULL cash included)."""
    return F.when(F.col(amountdollars) == 0, F.lit("internal")).otherwise(F.lit("external"))


def lifecycle_state(gap_days: str = "gap_days", gap: int = CONTINUING_GAP_DAYS) -> Column:
    """'new' without an earlier pay day, 'continuing' within ``gap`` days, else 'reactivated'."""
    g = F.col(gap_days)
    return (F.when(g.isNull(), F.lit("new"))
            .when(g <= gap, F.lit("continuing"))
            .otherwise(F.lit("reactivated")))
