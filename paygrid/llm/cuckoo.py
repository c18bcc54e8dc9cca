"""Exact deduplication through a sharded cuckoo-filter index.

The index holds the digests of live texts. Each shard keeps a cuckoo filter:
every digest has two buckets of four slots, and a slot holds a 16-bit tag and
the number of the digest's stored key. A text whose tag is in neither bucket
is new without looking at any key; a hit is verified against the keys stored
in those buckets. When an insertion finds no free slot after many moves, the
filter doubles and is refilled from the stored keys.

Texts are equal when identical after each run of ASCII blanks becomes one
space; null counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import BLANKS, stored

SLOTS = 4
MOST_MOVES = 200
DIGESTS_PER_SHARD = 50_000
LEAST_SHARDS = 128


class CuckooFilter:
    """Digests (bytes, 8 at least) with insertion, lookup and deletion.

    ``keys`` holds every digest by its number; deleted ones become None and
    leave the filter, so their slots serve later insertions.
    """

    def __init__(self, buckets: int = 64):
        self.keys: list[bytes | None] = []
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags = [[0] * SLOTS for _ in range(buckets)]
        self.numbers = [[0] * SLOTS for _ in range(buckets)]

    def _place(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:8], "little") & self.mask
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return (bucket ^ (tag * 0x5BD1E995)) & self.mask

    def find(self, digest: bytes) -> int:
        """The digest's number, or -1. Only tag hits read stored keys."""
        tag, *both = self._place(digest)
        for bucket in both:
            if tag in self.tags[bucket]:
                for held, number in zip(self.tags[bucket], self.numbers[bucket]):
                    if held == tag and self.keys[number] == digest:
                        return number
        return -1

    def insert(self, digest: bytes) -> int:
        """Add a digest that is not in the filter and return its number."""
        self.keys.append(digest)
        if not self._settle(len(self.keys) - 1):
            self._resize()
        return len(self.keys) - 1

    def _settle(self, number: int) -> bool:
        tag, bucket, other = self._place(self.keys[number])
        if 0 not in self.tags[bucket]:
            bucket = other
        for move in range(MOST_MOVES):
            tags, numbers = self.tags[bucket], self.numbers[bucket]
            if 0 in tags:
                free = tags.index(0)
                tags[free], numbers[free] = tag, number
                return True
            out = move % SLOTS
            tags[out], tag = tag, tags[out]
            numbers[out], number = number, numbers[out]
            bucket = self._other(bucket, tag)
        return False

    def _resize(self) -> None:
        buckets = 2 * (self.mask + 1)
        self._clear(buckets)
        while not all(self._settle(i) for i, key in enumerate(self.keys) if key is not None):
            buckets *= 2
            self._clear(buckets)

    def delete(self, digest: bytes) -> bool:
        """Remove a digest; False when it was not there."""
        number = self.find(digest)
        if number < 0:
            return False
        tag, *both = self._place(digest)
        for bucket in both:
            for slot in range(SLOTS):
                if self.tags[bucket][slot] == tag and self.numbers[bucket][slot] == number:
                    self.tags[bucket][slot] = 0
                    self.keys[number] = None
                    return True
        return False


def _digest() -> Column:
    return F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "), 256)


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest``: SHA-256 (hex) of the text with runs of blanks as one space."""
    return docs.select("doc_id", _digest().alias("digest"))


INDEX_SCHEMA = "shard int, digest string, keep_id long, copies long"


def _combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copies within one batch become one row, so a hot text reaches its shard as few rows."""
    for batch in batches:
        rows = batch.groupby(["shard", "digest", "step"], as_index=False)
        yield rows.agg(keep_id=("keep_id", "min"), copies=("copies", "sum"))


def _apply_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Live digests of one shard after its changes, applied in the order of their step."""
    live, keep, copies = CuckooFilter(), [], []
    rows = rows.sort_values(["step", "keep_id"])
    for digest, doc_id, count in zip(rows["digest"], rows["keep_id"], rows["copies"]):
        key = bytes.fromhex(digest)
        number = live.find(key)
        if number < 0 and count > 0:
            live.insert(key)
            keep.append(doc_id)
            copies.append(count)
        elif number >= 0:
            copies[number] += count
            if count > 0:
                keep[number] = min(keep[number], doc_id)
            if copies[number] <= 0:
                live.delete(key)
    held = [(k.hex(), i, n) for k, i, n in zip(live.keys, keep, copies) if k is not None]
    out = pd.DataFrame(held, columns=["digest", "keep_id", "copies"])
    return out.assign(shard=rows["shard"].iloc[0])[["shard", "digest", "keep_id", "copies"]]


def update_index(added: DataFrame, index: DataFrame | None = None,
                 removed: DataFrame | None = None) -> DataFrame:
    """The index after removing and then adding texts: one row per live digest.

    ``added`` and ``removed`` have ``doc_id`` and ``digest``. ``keep_id`` is the
    smallest doc_id a digest was ever added with while live; ``copies`` counts
    its live documents, and a digest leaves when none is left. Removing what
    is not there does nothing. Empty inputs give an empty index.
    """
    total = added.count() + (0 if index is None else index.count())
    shards = max(LEAST_SHARDS, -(-total // DIGESTS_PER_SHARD))

    def changes(rows: DataFrame, step: int, doc_id: str, copies: Column) -> DataFrame:
        shard = F.conv(F.substring("digest", -8, 8), 16, 10).cast("long") % shards
        return rows.select(shard.cast("int").alias("shard"), "digest", F.lit(step).alias("step"),
                           F.col(doc_id).cast("long").alias("keep_id"),
                           copies.cast("long").alias("copies"))

    parts = changes(added, 2, "doc_id", F.lit(1))
    if removed is not None:
        parts = parts.unionByName(changes(removed, 1, "doc_id", F.lit(-1)))
    parts = parts.mapInPandas(
        _combined, "shard int, digest string, step int, keep_id long, copies long")
    if index is not None:
        parts = parts.unionByName(changes(index, 0, "keep_id", F.col("copies")))
    return parts.groupBy("shard").applyInPandas(_apply_shard, INDEX_SCHEMA)


def exact_groups(docs: DataFrame) -> DataFrame:
    """Every document with the row that stays for its text.

    Returns ``doc_id, keep_id, group_size, kept, digest``. Null and empty
    texts are equal to each other. Rows that repeat a doc_id count as copies
    and share its verdict.
    """
    digests = stored(text_digests(docs), "digests")
    index = update_index(digests).select("digest", "keep_id", F.col("copies").alias("group_size"))
    return digests.join(index, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "digest")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each text, with all its columns, also where rows repeat a doc_id."""
    digests = F.collect_set(F.when(F.col("kept"), F.col("digest")))
    kept = stored(exact_groups(docs).groupBy("doc_id").agg(digests.alias("digests"), F.count("*").alias("n"))
                  .filter(F.size("digests") > 0), "kept")
    single = docs.join(kept.filter("n = 1"), "doc_id", "left_semi").select(docs.columns)
    repeated = kept.filter("n > 1").select("doc_id", F.explode("digests").alias("digest"))
    if repeated.isEmpty():
        return single
    rows = docs.select("doc_id", _digest().alias("digest"), F.struct(*docs.columns).alias("row"))
    return single.unionByName(rows.join(repeated, ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"])
                              .select("row.*"))
