"""Allowing or blocking URLs by given rules and by rules mined from them.

A given rule names a host and the beginning of a path. URLs that one fits are
labelled by it; Spark's FP-growth then finds combinations of URL parts that go
with a label. The rules with enough support and confidence judge all other
URLs. Each is filed under its rarest part, so a URL meets only the rules filed
under one of its own parts.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import stored

ALLOW, BLOCK = "allow", "block"
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.01, 0.7
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")


def host_of(url: str) -> Column:
    """What lies between the first ``://`` and the next ``/ ? #``, A-Z lower-cased; empty if none."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if none."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def given_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``, or null.

    ``rules`` holds ``(verdict, host, path)``; a rule fits its host and all
    subdomains where the path starts with the rule's.
    """
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_parts(url: str, host: Column, path: Column) -> Column:
    """Distinct parts: domain endings, host labels, path segments by place, query keys, scheme."""
    labels = F.split(host, "\\.")
    ends = F.transform(F.sequence(F.lit(1), F.least(F.lit(2), F.size(labels))), lambda k: F.concat(
        F.lit("host:"), F.array_join(F.slice(labels, F.size(labels) - k + 1, k), ".")))
    segments = F.transform(F.slice(F.split(path, "/"), F.lit(2), F.greatest(F.length(path), F.lit(1))), lambda s, i: F.concat(
        F.lit("path"), i, F.lit(":"), F.regexp_replace(s, "[0-9]+", "0")))
    keys = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit("[?&]([^=&#]+)"), 1),
                       lambda k: F.concat(F.lit("key:"), k))
    scheme = F.array(F.concat(F.lit("scheme:"), F.substring_index(F.coalesce(url, F.lit("")), "://", 1)))
    first = F.array(F.concat(F.lit("first:"), labels[0]))
    # The last label is a domain ending.
    inner = F.transform(F.slice(labels, F.lit(2), F.greatest(F.size(labels) - 2, F.lit(0))),
                        lambda label: F.concat(F.lit("label:"), label))
    return F.array_distinct(F.concat(ends, first, inner, segments, keys, F.when(
        F.instr(url, "://") > 0, scheme).otherwise(F.array().cast("array<string>"))))


def alike_parts(labelled: DataFrame) -> DataFrame:
    """``part, name``: parts that occur in just the same labelled URLs have one name.

    No rule can tell them apart, but mining would go through every combination
    of them. The sets of URLs are compared by their size and two sums of hashes.
    """
    parts = F.col("parts")
    url = [F.sum(F.xxhash64(parts, F.lit(seed)).cast("decimal(38,0)")).alias(f"url{seed}") for seed in (0, 1)]
    found = labelled.select(F.explode("parts").alias("part"), "parts").groupBy("part").agg(F.count("*").alias("n"), *url)
    return found.select("part", F.min("part").over(Window.partitionBy("n", "url0", "url1")).alias("name"))


def with_names(kinds: DataFrame, names: DataFrame) -> DataFrame:
    """``parts, named``: combinations of parts, and the names of their parts."""
    rows = kinds.select("parts", F.explode_outer("parts").alias("part")).join(names, "part", "left")
    return rows.groupBy("parts").agg(F.collect_set(F.coalesce("name", "part")).alias("named"))


def mine_rules(labelled: DataFrame, support: float = LEAST_SUPPORT,
               confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Rules ``(parts, verdict, confidence, support)`` from rows ``parts, verdict``.

    A rule is left out when one with fewer parts says the same with at least
    its confidence.
    """
    label = F.concat(F.lit("verdict:"), F.col("verdict"))
    baskets = labelled.select(F.concat("parts", F.array(label)).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    found = stored(model.associationRules.filter(F.col("consequent")[0].startswith("verdict:")).select(
        F.col("antecedent").alias("parts"), F.substring_index(F.col("consequent")[0], ":", -1)
        .alias("verdict"), "confidence", "support"), "rules")
    plainer = found.select(F.col("parts").alias("fewer"), F.col("verdict").alias("same"),
                           F.col("confidence").alias("known"))
    return found.join(plainer, (F.col("verdict") == F.col("same")) & (F.size("fewer") < F.size("parts"))
                      & (F.col("known") >= F.col("confidence"))
                      & (F.size(F.array_except("fewer", "parts")) == 0), "left_anti")


def judge(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict, confidence`` of every page.

    A given rule decides first (confidence 1). Otherwise the mined rule with
    the highest confidence, then support, does; a URL that none fits gets the
    commoner label of all labelled URLs, and ``allow`` when there is none.
    """
    given = given_rule(F.col("host"), F.col("path"), rules)
    read = stored(pages.select("page_id", "url", host_of("url").alias("host"), path_of("url").alias("path"))
                  .withColumn("host", F.coalesce("host", F.lit("")))
                  .withColumn("path", F.coalesce("path", F.lit("")))
                  .withColumn("given", given)
                  .withColumn("parts", url_parts("url", F.col("host"), F.col("path"))).drop("url"), "urls")
    labelled = read.filter("given is not null").select("parts", F.col("given.verdict").alias("verdict"))
    votes = {r["verdict"]: r["n"] for r in labelled.groupBy("verdict").agg(F.count("*").alias("n")).collect()}
    usual = max(sorted(votes), key=votes.get, default=ALLOW)
    # Pages with equal parts get equal verdicts, so each combination is judged once.
    named = stored(with_names(read.select("parts").distinct(), alike_parts(labelled)), "named")
    labelled = labelled.join(named, "parts").select(F.col("named").alias("parts"), "verdict")
    mined = mine_rules(labelled) if votes else _no_rules(pages.sparkSession)

    asked = read.filter("given is null").select("parts").distinct().join(named, "parts")
    kinds = stored(asked.select(F.col("named").alias("parts"), F.col("parts").alias("own")), "kinds")
    often = kinds.select(F.explode("parts").alias("part")).groupBy("part").agg(F.count("*").alias("held"))
    filed = (mined.withColumn("rule_id", F.monotonically_increasing_id())
             .withColumn("part", F.explode("parts")).join(often, "part"))
    filed = stored(filed.groupBy("rule_id").agg(
        F.min_by("part", F.struct("held", "part")).alias("part"), F.first("parts").alias("needed"),
        F.first("verdict").alias("verdict"), F.first("confidence").alias("confidence"),
        F.first("support").alias("support")).drop("rule_id"), "filed")
    best = F.max(F.struct("confidence", "support", "verdict"))
    judged = (kinds.withColumn("part", F.explode("parts")).join(filed, "part")
              .filter(F.size(F.array_except("needed", "parts")) == 0)
              .groupBy("own").agg(best.alias("best")).withColumnRenamed("own", "parts"))
    verdict = F.coalesce("given.verdict", "best.verdict", F.lit(usual))
    return read.join(stored(judged, "judged"), "parts", "left").select(
        "page_id", "host", "path", F.col("given.rule").alias("rule"), verdict.alias("verdict"),
        F.when(F.col("given").isNotNull(), 1.0).otherwise(F.col("best.confidence")).alias("confidence"))


def _no_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "parts array<string>, verdict string, confidence double, support double")
