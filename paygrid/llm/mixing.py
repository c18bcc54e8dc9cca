"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Within a source, longer documents
are favoured: a document is expected in the mix a number of times that grows
with the logarithm of its length, up to a limit. Its whole copies are certain;
the rest is a chance ``p``. Documents are ranked by their random odds divided
by the odds of ``p``, and are taken in that order until the target is met.
This gives samples of fixed size with unequal chances, and the same one on
every run.

No source is ever ranked in one task: a histogram over the ranking value
finds the short stretch in which the target is met, and only that stretch, and
later ones while words are missing, are looked at row by row.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import WORD, stored

MOST_COPIES = 3
SOURCE_WEIGHTS = (1, 2, 3)


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII blanks; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(parts: DataFrame, within: list[str], total: str) -> DataFrame:
    """Split ``total`` among the rows of a group by ``weight``, none above its ``cap``.

    What a row cannot take goes to the others by weight, until no row is above
    its cap. Adds ``share``. Rows fill up in order of cap over weight, so one
    ordered pass finds how many are full.
    """
    group = Window.partitionBy(*within)
    order = group.orderBy(F.col("cap") / F.col("weight"), "order_key")
    full = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.col(total) - F.coalesce(F.sum("cap").over(full), F.lit(0.0)))
             / (F.sum("weight").over(group) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))))
    ranked = parts.filter("weight > 0").withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
        .over(group))
    shared = ranked.withColumn("share", F.least(F.col("cap"), F.coalesce(
        F.col("level") * F.col("weight"), F.col("cap")))).drop("level")
    return shared.unionByName(parts.filter("weight <= 0").withColumn("share", F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   most: float = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the words of all sources; none gets more than ``most`` times its own.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.row_number().over(order) - 1) % len(weights) + 1)
    parts = sizes.select("source", "source_size", turn.alias("weight"), F.lit(0).alias("all"),
                         (F.col("source_size") * float(most)).alias("cap"),
                         F.coalesce("source", F.lit("")).alias("order_key"),
                         F.sum("source_size").over(Window.partitionBy(F.lit(0))).alias("total"))
    return share_out(parts, ["all"], "total").select("source", "source_size", F.col("share").alias("target"))


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """The documents of one stretch that are taken: in rank order, each that still fits."""
    left = rows["left"].iloc[0]
    docs = rows.groupby("doc_id", as_index=False).agg(value=("value", "min"), size=("size", "sum"))
    taken = []
    for doc_id, size in docs.sort_values(["value", "doc_id"])[["doc_id", "size"]].itertuples(index=False):
        if size <= left:
            taken.append((doc_id, size))
            left -= size
    return pd.DataFrame(taken, columns=["taken_id", "taken_size"], dtype="int64").assign(
        source_key=rows["source_key"].iloc[0])


def _fill_up(open_rows: DataFrame, histogram: DataFrame, reached: DataFrame) -> DataFrame:
    """``taken_id`` of the documents taken from the stretch in which a target is reached onwards.

    While words are missing, the next stretch with a document that may fit is
    filled. At the end one more document is taken if that brings the words
    nearer to the target.
    """
    taken, at, ends = [], reached, []
    while not at.isEmpty():
        edge = open_rows.drop("left").join(at, ["source_key", "stretch"]).select(
            "source_key", "doc_id", "size", "value", "left")
        taken.append(stored(edge.groupBy("source_key").applyInPandas(
            _fill, "taken_id long, taken_size long, source_key string"), "edge"))
        used = taken[-1].groupBy("source_key").agg(F.sum("taken_size").alias("used"))
        at = stored(at.join(used, "source_key", "left").select(
            "source_key", "stretch", (F.col("left") - F.coalesce("used", F.lit(0))).alias("left")), "filled")
        ends.append(at)
        later = histogram.select("source_key", F.col("stretch").alias("next"), "least")
        at = stored(at.join(later, "source_key").filter("next > stretch and least <= left")
                    .groupBy("source_key").agg(F.min("next").alias("stretch"), F.first("left").alias("left")), "next")
    if not taken:
        return reached.select(F.lit(0).cast("long").alias("taken_id"))
    every = reduce(DataFrame.unionByName, taken).select("taken_id")
    missing = reduce(DataFrame.unionByName, ends).groupBy("source_key").agg(F.min("left").alias("left"))
    rest = (open_rows.drop("left").join(reached.select("source_key", F.col("stretch").alias("first")), "source_key")
            .join(missing, "source_key").filter("stretch >= first and size > 0 and size < 2 * left")
            .join(every, F.col("doc_id") == F.col("taken_id"), "left_anti")
            .groupBy("source_key", "doc_id").agg(F.sum("size").alias("size"), F.first("left").alias("left"))
            .filter("size < 2 * left").groupBy("source_key").agg(F.min(F.struct("size", "doc_id")).alias("one")))
    return stored(every.unionByName(rest.select(F.col("one.doc_id").alias("taken_id"))), "taken-last")


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
             most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies``.

    Null is a source of its own. Documents without words are not taken, and a
    source without words gets no target. Rows that repeat a doc_id share its
    chance. Words taken miss a source's target by at most half the length of one
    document, mostly by much less.
    """
    key = F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"))
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                               word_count().alias("size"))
                   .withColumn("source_key", F.to_json(key))
                   .withColumn("length_class", F.floor(F.log2(F.col("size") + 1.0)).cast("int")), "sizes")
    classes = stored(sized.groupBy("source", "source_key", "length_class").agg(
        F.sum("size").alias("words"), F.count("*").alias("held")), "classes")
    sources = stored(source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")),
                                    weights, most).withColumn("source_key", F.to_json(key)), "targets")
    wanted = F.col("words") * F.col("length_class").cast("double")
    expected = share_out(
        classes.join(sources.drop("source"), "source_key").select(
            "source_key", "length_class", "words", "held", "source_size", "target",
            wanted.alias("weight"), (F.col("words") * float(most)).alias("cap"),
            F.col("length_class").alias("order_key")), ["source_key"], "target")
    times = F.when(F.col("words") > 0, F.col("share") / F.col("words")).otherwise(0.0)
    rounded = F.round(times, 9)
    certain = F.floor(rounded)
    expected = stored(expected.select(
        "source_key", "length_class", "source_size", "target", "words", "held",
        certain.alias("certain"), (rounded - certain).alias("chance")), "expected")
    left = expected.groupBy("source_key").agg(
        (F.max("target") - F.sum(F.col("certain") * F.col("words"))).alias("left"),
        F.greatest(F.lit(1), F.floor(F.sqrt(F.sum("held")) / 2)).alias("stretches"))
    plan = stored(expected.join(left, "source_key").drop("words", "held"), "plan")

    drawn = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = drawn / (1 - drawn) / (F.col("chance") / (1 - F.col("chance")))
    ranked = (sized.join(plan, ["source_key", "length_class"])
              .withColumn("value", F.when(F.col("chance") > 0, odds / (1 + odds))))
    stretch = F.floor(F.col("value") * F.col("stretches"))
    open_rows = ranked.filter("value is not null").withColumn("stretch", stretch)
    histogram = open_rows.groupBy("source_key", "stretch").agg(
        F.sum("size").alias("words"), F.max("left").alias("left"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least"))
    histogram = stored(histogram, "histogram")
    before = Window.partitionBy("source_key").orderBy("stretch")
    reached = (histogram.withColumn("ahead", F.sum("words").over(before) - F.col("words"))
               .filter("ahead <= left").groupBy("source_key")
               .agg(F.max(F.struct("stretch", (F.col("left") - F.col("ahead")).alias("left"))).alias("last")))
    reached = stored(reached.select("source_key", "last.stretch", "last.left"), "reached")
    taken = _fill_up(open_rows, histogram, reached)
    ends = reached.select("source_key", F.col("stretch").alias("last_stretch"))
    extra = F.col("value").isNotNull() & ((stretch < F.col("last_stretch")) | F.col("taken_id").isNotNull())
    copies = F.col("certain") + F.coalesce(extra, F.lit(False)).cast("long")
    ranked = ranked.join(ends, "source_key", "left").join(taken, F.col("doc_id") == F.col("taken_id"), "left")
    return ranked.select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, copies).otherwise(0).cast("long").alias("copies"))


def mix(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_COPIES,
        seed: int = 0) -> DataFrame:
    """The mixed documents, with all their columns; a document taken twice is two rows."""
    plan = plan_mix(docs, weights, most, seed).filter("copies > 0").select("doc_id", "copies").distinct()
    taken = stored(plan.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
                               .alias("copy")).select("doc_id"), "taken")
    return docs.join(taken, "doc_id").select(*[docs[c] for c in docs.columns])
