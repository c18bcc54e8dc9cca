"""Packing token sequences with little padding.

Documents are cut into pieces of at most one sequence. Pieces are packed by
their length histogram: lengths are taken longest first, and all pieces of a
length go to the sequence pattern with the most room (the shortest pack), or
start new ones. Only the histogram, at most one row per length, is seen in
one place; pieces then find their sequence by their rank among the pieces of
their length, which is counted in many small groups.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .encoding import encoder
from .tables import stored, texts

SEQUENCE_TOKENS = 2048
END_ID = 1
PIECES_AT_ONCE = 1000
WORDS_KEPT = 600_000  # by each worker, with their ids
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``size`` ids of each document, which ends with ``end_id``.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text
    is the end id alone.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary, WORDS_KEPT).encode
        names = ["doc_id", "start", "length", "doc_tokens", "ids"]
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"].tolist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, at, min(size, len(ids) - at), len(ids),
                          ids[at:at + size].tobytes()) for at in range(0, len(ids), size)]
                if len(rows) >= PIECES_AT_ONCE:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names)

    return texts(docs).mapInPandas(cut, PIECES)


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Shortest-pack-first over a length histogram.

    Returns runs ``(length, first_rank, count, first_sequence, offset)``: the
    pieces of a length with ranks from first_rank on lie at that offset, one
    each, in the sequences from first_sequence on.
    """
    room: dict[int, list[tuple[int, tuple]]] = defaultdict(list)  # by free tokens
    done: list[tuple[int, tuple]] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            free = max(room, default=0)
            if free < length:
                room[size - length].append((left, (length,)))
                break
            packs, pattern = room[free].pop()
            if not room[free]:
                del room[free]
            used = min(left, packs)
            if used < packs:
                room[free].append((packs - used, pattern))
            (room[free - length] if free > length else done).append((used, (*pattern, length)))
            left -= used
    runs, sequence, ranks = [], 0, dict.fromkeys(counts, 0)
    for packs, pattern in done + [x for free in sorted(room) for x in room[free]]:
        offset = 0
        for length in pattern:
            runs.append((length, ranks[length], packs, sequence, offset))
            ranks[length] += packs
            offset += length
        sequence += packs
    return runs


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with ``length`` from 1 to ``size``) plus ``sequence_id`` and ``offset``.

    All other columns are kept; columns already named like the added ones are
    replaced. Equal lengths are interchangeable, so rows with equal doc_id are
    no trouble. Offsets within a sequence leave no gap.
    """
    spark = pieces.sparkSession
    held = stored(pieces.select("doc_id", "start", "length", F.struct("*").alias("piece")), "pieces")
    # Ranks are counted in groups of about the square root of all pieces.
    groups = max(16, math.isqrt(held.count()))
    dealt = held.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).cast("int"))
    sizes = stored(dealt.groupBy("length", "pack_group").agg(F.count("*").alias("held")), "lengths")
    counts = {int(r["length"]): r["n"] for r in
              sizes.groupBy("length").agg(F.sum("held").alias("n")).collect()}
    columns = "length long, first_rank long, packs long, first_sequence long, place long"
    runs = spark.createDataFrame(pd.DataFrame(pack_histogram(counts, size),
                                              columns=[c.split()[0] for c in columns.split(", ")],
                                              dtype="int64"), columns)
    runs = runs.groupBy("length").agg(F.array_sort(F.collect_list(F.struct(
        "first_rank", "packs", "first_sequence", "place"))).alias("runs"))
    before = Window.partitionBy("length").orderBy("pack_group")
    starts = (sizes.withColumn("ahead", F.sum("held").over(before) - F.col("held"))
              .drop("held").join(runs, "length"))
    within = Window.partitionBy("length", "pack_group").orderBy("doc_id", "start")
    run = F.filter("runs", lambda r: (r["first_rank"] <= F.col("rank"))
                   & (F.col("rank") < r["first_rank"] + r["packs"]))[0]
    added = {"sequence_id": F.col("run.first_sequence") + F.col("rank") - F.col("run.first_rank"),
             "offset": F.col("run.place")}
    return (dealt.withColumn("row", F.row_number().over(within))
            .join(starts, ["length", "pack_group"])
            .withColumn("rank", F.col("ahead") + F.col("row") - 1).withColumn("run", run)
            .select(*[F.col("piece")[c].alias(c) for c in pieces.columns if c.lower() not in added],
                    *[value.alias(name) for name, value in added.items()]))
