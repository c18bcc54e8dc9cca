"""Predictive jobs over pay history and crown levels.

``payer_return_scores`` fits a logistic regression (Spark ML, trained with
distributed tree aggregation) that predicts whether a paying user-day is
followed by another pay day within seven days, and scores every paying
user-day in the reporting period.

``crown_level_forecast`` predicts a user's crown level on paying days that
have no same-day gift by carrying the last gift-observed level forward (an
as-of lookup done with a per-user window over day-level rows), falling back
to the profile rank only for users never seen gifting.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.classify import CONTINUING_GAP_DAYS, crown_tier
from ..functions.dates import as_date, before, in_period, period
from ..sources.tables import Sources
from .paydays import user_day_revenue
from .segments import daily_crown_levels, segment_rows

RETURN_FEATURES = ["gap", "first_time", "gross", "cash_share", "pay_days_before",
                   "days_active", "pays_30d", "weekday"]


def return_features(udr: DataFrame, gap: int = CONTINUING_GAP_DAYS) -> DataFrame:
    """Per paying user-day: pay-history features and the return label.

    ``label`` is 1.0 when the user's next pay day comes within ``gap`` days.
    Features only look backwards from the day itself.
    """
    w = Window.partitionBy("userid").orderBy("day")
    recent = (Window.partitionBy("userid").orderBy(F.col("epoch_day"))
              .rangeBetween(-30, -1))
    prev_gap = F.datediff("day", "previous_gross_pay_day")
    rows = udr.withColumn("epoch_day", F.datediff("day", F.lit(_dt.date(1970, 1, 1))))
    return rows.select(
        "day", "userid", "locale", "next_gross_pay_day",
        F.coalesce(prev_gap, F.lit(0)).cast("double").alias("gap"),
        F.col("previous_gross_pay_day").isNull().cast("double").alias("first_time"),
        F.coalesce("gross_rev", F.lit(0.0)).alias("gross"),
        F.when(F.coalesce("gross_rev", F.lit(0.0)) > 0,
               F.coalesce("external_rev", F.lit(0.0)) / F.col("gross_rev"))
         .otherwise(F.lit(0.0)).alias("cash_share"),
        (F.row_number().over(w) - 1).cast("double").alias("pay_days_before"),
        F.datediff("day", F.min("day").over(w)).cast("double").alias("days_active"),
        F.count(F.lit(1)).over(recent).cast("double").alias("pays_30d"),
        F.dayofweek("day").cast("double").alias("weekday"),
        (F.datediff("next_gross_pay_day", "day") <= gap).cast("double").alias("label_raw"),
    ).withColumn("label", F.coalesce("label_raw", F.lit(0.0))).drop("label_raw")


def labelled_before(features: DataFrame, cutoff: _dt.date, gap: int = CONTINUING_GAP_DAYS) -> DataFrame:
    """Rows whose label is fully observed before ``cutoff`` (the next ``gap`` days lie before it)."""
    last = cutoff - _dt.timedelta(days=gap + 1)
    return features.filter(F.col("day") <= F.lit(last))


def fit_return_model(train: DataFrame):
    """Logistic regression over the pay-history features."""
    assembler = VectorAssembler(inputCols=RETURN_FEATURES, outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[assembler, lr]).fit(train)


def score(model, rows: DataFrame) -> DataFrame:
    """``p_return``: the model's probability of a return within the gap."""
    out = model.transform(rows)
    return out.withColumn("p_return", vector_to_array("probability")[1])


def payer_return_scores(src: Sources, as_of: str, months: int = 3,
                        gap: int = CONTINUING_GAP_DAYS) -> DataFrame:
    """Train on labelled pay days before the period, score every paying user-day in it.

    ``label`` is given where the next seven days are already known by
    ``as_of``; otherwise it is NULL.
    """
    udr = user_day_revenue(src.store, src.diamonds, src.gifts, src.users, until=as_of)
    feats = return_features(udr, gap).checkpoint()
    start, end = period(as_of, months)
    train = labelled_before(feats, start, gap)
    model = fit_return_model(train)
    recent = feats.filter(in_period("day", as_of, months))
    known = F.col("day") <= F.lit(end - _dt.timedelta(days=gap + 1))
    return (score(model, recent)
            .select("day", "userid", "locale", F.col("p_return").alias("p_return"),
                    F.when(known, F.col("label")).alias("label")))


def return_model_holdout(src: Sources, as_of: str, gap: int = CONTINUING_GAP_DAYS,
                         holdout_days: int = 60) -> tuple[float, float]:
    """(AUC on held-out later days, share of positives) for a model trained on earlier days."""
    udr = user_day_revenue(src.store, src.diamonds, src.gifts, src.users, until=as_of)
    feats = labelled_before(return_features(udr, gap), as_date(as_of), gap).checkpoint()
    split = as_date(as_of) - _dt.timedelta(days=holdout_days + gap + 1)
    model = fit_return_model(feats.filter(F.col("day") < F.lit(split)))
    test = model.transform(feats.filter(F.col("day") >= F.lit(split)))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(test)
    positives = test.agg(F.avg("label")).first()[0]
    return auc, positives


def crown_level_forecast(src: Sources, as_of: str, months: int = 3) -> DataFrame:
    """Forecast crown levels for paying user-days of the period without a same-day gift.

    ``forecast_level`` is the user's most recent gift-observed level before
    that day; users never seen gifting fall back to the profile rank (floored
    at 0). ``profile_level`` is what the revenue report uses instead.
    """
    levels = daily_crown_levels(src.goodies.filter(before("datecreated", as_of)))
    observed = (levels.filter(F.col("day").isNotNull() & F.col("fromuserid").isNotNull()
                              & F.col("crown_levels").isNotNull())
                .select("day", F.col("fromuserid").alias("userid"),
                        F.col("crown_levels").alias("level")))
    rows = segment_rows(src.store, src.diamonds, src.gifts, src.goodies, src.users, as_of, months)
    targets = (rows.filter(F.col("daily_level").isNull())
               .select("day", "userid", "locale", "globalspenderrank").distinct())
    return carry_forward(observed, targets)


def carry_forward(observed: DataFrame, targets: DataFrame) -> DataFrame:
    """As-of lookup of each target day's latest earlier observed level, per user.

    Both inputs are day-level (one observation per user and day), so each
    user's window holds at most one row per day of history.
    """
    obs = observed.select("userid", "day", "level", F.lit(None).cast("string").alias("locale"),
                          F.lit(None).cast("int").alias("globalspenderrank"),
                          F.lit(0).alias("is_target"))
    tgt = targets.select("userid", "day", F.lit(None).cast("int").alias("level"), "locale",
                         "globalspenderrank", F.lit(1).alias("is_target"))
    # Strictly earlier days only, so a day's own observation never feeds its forecast.
    w = (Window.partitionBy("userid").orderBy("epoch_day")
         .rangeBetween(Window.unboundedPreceding, -1))
    seen_day = F.when(F.col("level").isNotNull(), F.col("day"))
    both = obs.unionByName(tgt).withColumn(
        "epoch_day", F.datediff("day", F.lit(_dt.date(1970, 1, 1)))).select(
        "*", F.last("level", ignorenulls=True).over(w).alias("last_level"),
        F.last(seen_day, ignorenulls=True).over(w).alias("last_seen_day"))
    rank = F.col("globalspenderrank")
    profile = F.when(rank <= 0, F.lit(0)).otherwise(rank).cast("int")
    out = both.filter(F.col("is_target") == 1).select(
        "day", "userid", "locale", profile.alias("profile_level"),
        F.coalesce(F.col("last_level"), profile).cast("int").alias("forecast_level"),
        "last_seen_day",
        F.datediff("day", "last_seen_day").alias("days_since_seen"))
    return out.withColumn("forecast_tier", crown_tier("forecast_level"))


def crown_forecast_holdout(src: Sources, as_of: str) -> DataFrame:
    """Tier accuracy on days that do have a gift: carried-forward level versus profile rank.

    Each observed gift day is predicted from earlier days only, so the
    observed level is held out from its own forecast.
    """
    levels = daily_crown_levels(src.goodies.filter(before("datecreated", as_of)))
    observed = (levels.filter(F.col("day").isNotNull() & F.col("fromuserid").isNotNull()
                              & F.col("crown_levels").isNotNull())
                .select("day", F.col("fromuserid").alias("userid"),
                        F.col("crown_levels").alias("level")))
    users = src.users.select("userid", "locale", "globalspenderrank")
    targets = observed.join(users, "userid").select("day", "userid", "locale",
                                                    "globalspenderrank")
    fc = carry_forward(observed, targets).join(
        observed.withColumnRenamed("level", "actual"), ["userid", "day"])
    actual_tier = crown_tier("actual")
    return fc.agg(
        F.count(F.lit(1)).alias("days"),
        F.avg((F.col("forecast_tier").eqNullSafe(actual_tier)).cast("double")).alias("forecast_acc"),
        F.avg((crown_tier("profile_level").eqNullSafe(actual_tier)).cast("double"))
        .alias("profile_acc"))
