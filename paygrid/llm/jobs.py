"""Runnable corpus jobs over the tables below a folder.

Each takes ``(spark, root)``, reads ``documents`` (and the tables it names)
and returns one row per document or piece, with checksums in place of token
ids or texts, so results can be compared and stored cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    cuckoo, mixing, near_dedup, packing, pii, quality, token_files, toxicity, url_rules, vector_dedup, whitening)
from .encoding import vocabulary_path
from .tables import documents


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of all sources at weights 1, 2, 3 in turn."""
    plan = mixing.plan_mix(documents(spark, root))
    return plan.withColumn("taken", F.col("copies") * F.col("size"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies among sequences of 2048 tokens."""
    pieces = packing.token_pieces(documents(spark, root), vocabulary_path())
    return packing.pack(pieces.select("doc_id", "start", "length", "doc_tokens",
                                      F.crc32("ids").alias("ids_crc32")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~toxicity.held_out())
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return cuckoo.exact_groups(documents(spark, root)).withColumnRenamed("digest", "text_sha256")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place."""
    files = token_files.write_token_files(documents(spark, root), vocabulary_path())
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_groups(documents(spark, root), width=2)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels; source and language
    stand for the host and the path it comes from."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~toxicity.held_out())
    curve = quality.fit(docs, labels)
    return quality.score(docs, curve, "source", "lang").withColumns({
        "held_out": toxicity.held_out(), "kept": F.col("score") >= quality.THRESHOLD})


# Hosts and paths known to be wanted or not, as (verdict, host, path).
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by the given rules or by those mined from them."""
    return url_rules.judge(spark.read.parquet(f"{root}/pages.parquet"), URL_RULES)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    docs = documents(spark, root)
    found = pii.find(docs, pii.fit(docs))
    order = F.array(*[F.lit(kind) for kind in pii.KINDS])

    def listed(spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
            F.array_position(order, s["kind"]).alias("no"), s["start"].alias("start"), s["end"].alias("end"),
            s["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def held(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[held(kind) for kind in pii.KINDS],
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the four leading principal components, at unit variance."""
    return whitening.whiten(spark.read.parquet(f"{root}/embeddings.parquet"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its near copies counted and the one of its group that stays."""
    return vector_dedup.near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
