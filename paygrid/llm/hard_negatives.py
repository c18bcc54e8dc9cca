"""Hard negatives: rows of another label that score just below an anchor's positives.

Everything asked here is a window: the first few rows, by falling score against
an anchor, with the anchor's label or another one and a score between two
bounds. An anchor's positives fill one window; each positive opens another one
for its negatives.

Windows are filled by threshold joins. A join finds all rows that reach a
window's threshold; where it found too few, the threshold is lowered and only
the scores below the former one are looked at. Within a join the scores are
never all worked out:

* dimensions are taken strongest first, and the weakest ones, in which even the
  longest vectors together can't reach the threshold, stay out of the index;
* scores are added up a few dimensions at a time, and a pair is given up as
  soon as what it has plus the product of the remaining norms is too low;
* what is left is worked out exactly, in integers.

Anchors are taken in batches of bounded size that are sent to all tasks, so
the rows themselves never move, and a task returns no more than a full window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored
from .vectors import as_integers, is_finite, longest, matrix, one_per_id, pieces

POSITIVES = NEGATIVES = 5
LEAST_PERCENT, MOST_PERCENT = 80, 100  # of the positive's score
SCALE = 256
SENT_AT_ONCE = 2_000_000  # entries of the anchors of one batch
ANCHORS_PER_STEP = 512
ROWS_PER_STEP = 2048
STEPS = 8  # parts in which the dimensions are added up
FEW = 0.02  # share of pairs from which on each is worked out on its own
FIRST_LOOK, WIDER, LOOKS = 4, 16, 4  # rows a first threshold should find for each one wanted; growth; joins at most

Z = np.linspace(-9, 9, 2001)
TAIL = np.array([NormalDist().cdf(-z) for z in Z])


def candidates(rows: np.ndarray, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs (anchor, row) that may reach the anchor's ``least`` score."""
    dims = rows.shape[1]
    order = np.argsort((rows ** 2).sum(axis=0), kind="stable")
    rows, anchors = rows[:, order], anchors[:, order]
    row_norms, anchor_norms = (np.sqrt(np.cumsum(np.pad(x ** 2, ((0, 0), (1, 0))), axis=1)) * (1 + 1e-9)
                               for x in (rows, anchors))
    omitted = int((row_norms.max(axis=0) * anchor_norms.max(axis=0) < least.min()).sum())
    if omitted > dims:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    live = np.arange(len(rows))
    score = np.zeros((len(anchors), len(rows)))
    indexed = np.linspace(max(omitted - 1, 0), dims, STEPS + 1).astype(int)
    edges = np.unique(np.concatenate([[0], indexed]))
    for start, end in zip(edges[-2::-1], edges[:0:-1]):
        score += anchors[:, start:end] @ rows[live, start:end].T
        reach = score + anchor_norms[:, start, None] * row_norms[live, start]
        open_pairs = reach >= least[:, None]
        if open_pairs.mean() <= FEW:
            break
        useful = open_pairs.any(axis=0)
        if not useful.all():
            live, score, open_pairs = live[useful], score[:, useful], open_pairs[:, useful]
    a, r = np.nonzero(open_pairs)
    return a, live[r]


@dataclass
class Windows:
    """Windows of one batch: the anchor's position, what it takes and how much is missing."""

    anchor: np.ndarray
    same_label: bool
    most: np.ndarray
    least: np.ndarray
    missing: np.ndarray
    number: np.ndarray

    def only(self, which: np.ndarray) -> Windows:
        return Windows(self.anchor[which], self.same_label, self.most[which], self.least[which],
                       self.missing[which], self.number[which])


@dataclass
class Anchors:
    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray


def _first(found: pd.DataFrame) -> pd.DataFrame:
    """The first rows of each window, as many as it misses."""
    found = found.sort_values(["window", "score", "id"], ascending=[True, False, True])
    return found[found.groupby("window").cumcount() < found["missing"]]


def _in_block(ids: np.ndarray, labels: np.ndarray, x: np.ndarray, anchors: Anchors, windows: pd.DataFrame,
              same_label: bool) -> Iterator[pd.DataFrame]:
    """Rows of one block for each window, for a few anchors at a time."""
    lowest = windows.groupby("anchor")["threshold"].min()
    for start in range(0, len(lowest), ANCHORS_PER_STEP):
        some = lowest.iloc[start:start + ANCHORS_PER_STEP]
        own = some.index.to_numpy()
        a, r = candidates(x.astype(float), anchors.x[own].astype(float), some.to_numpy(float))
        fits = ((labels[r] == anchors.labels[own[a]]) == same_label) & (ids[r] != anchors.ids[own[a]])
        a, r = own[a[fits]], r[fits]
        score = np.concatenate([np.einsum("ij,ij->i", anchors.x[a[i:i + 10_000]], x[r[i:i + 10_000]])
                                for i in range(0, len(a), 10_000)] or [np.zeros(0, np.int64)])
        found = pd.DataFrame({"anchor": a, "id": ids[r], "score": score}).merge(windows, on="anchor")
        found = found[(found["score"] >= found["threshold"]) & (found["score"] <= found["most"])]
        yield _first(found[["window", "missing", "id", "score"]])


def _join(blocks: DataFrame, dims: int, anchors: Anchors, windows: Windows, threshold: np.ndarray) -> DataFrame:
    """``window, place, id, score``: the first rows of each window that reach its threshold."""
    asked = pd.DataFrame({"window": windows.number, "anchor": windows.anchor, "most": windows.most,
                          "missing": windows.missing, "threshold": threshold})
    sent = blocks.sparkSession.sparkContext.broadcast((anchors, asked))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, asked = sent.value
        best = None
        for batch in batches:
            for ids, labels, x in zip(batch["ids"], batch["labels"], batch["x"]):
                ids, labels, x = (np.frombuffer(held, np.int64) for held in (ids, labels, x))
                found = list(_in_block(ids, labels, x.reshape(-1, dims), anchors, asked, windows.same_label))
                best = _first(pd.concat(found if best is None else [best, *found]))
        if best is not None:
            yield best

    found = blocks.mapInPandas(run, "window long, missing long, id long, score long")
    order = Window.partitionBy("window").orderBy(F.col("score").desc(), "id")
    kept = stored(found.withColumn("place", F.row_number().over(order)).filter("place <= missing"), "found")
    sent.destroy()
    return kept


def _thresholds(windows: Windows, spread: np.ndarray, rows: float, wanted: float) -> np.ndarray:
    """Score that so many more rows than ``wanted`` a missing row should reach, were the scores normal."""
    above = rows * np.interp(windows.most / spread[windows.anchor], Z, TAIL)
    share = np.clip((above + wanted * windows.missing) / rows, TAIL[-1], 1)
    z = np.interp(-share, -TAIL, Z)
    return np.where(share >= 0.5, windows.least, np.maximum(np.floor(z * spread[windows.anchor]), windows.least))


def _filled(blocks: DataFrame, dims: int, anchors: Anchors, windows: Windows, spread: np.ndarray,
            rows: float) -> DataFrame:
    """``window, rank, id, score``: every window filled, as far as there are rows for it."""
    parts, total = [], windows.missing.copy()
    all_windows, at = windows, np.arange(len(total))
    for look in range(LOOKS):
        last = look == LOOKS - 1
        threshold = windows.least if last else _thresholds(windows, spread, rows, FIRST_LOOK * WIDER ** look)
        found = _join(blocks, dims, anchors, windows, threshold)
        # What a window had before this join comes first.
        parts.append(found.select("window", "missing", "place", "id", "score"))
        counts = found.groupBy("window").count().toArrow()
        got = np.zeros(len(total), np.int64)
        got[counts["window"].to_numpy()] = counts["count"].to_numpy()
        missing = windows.missing - got[at]
        again = (missing > 0) & (threshold > windows.least)
        windows = Windows(windows.anchor, windows.same_label, threshold - 1, windows.least, missing,
                          windows.number).only(again)
        at = at[again]
        if not len(at):
            break
    wanted = int(all_windows.missing.max())
    return reduce(DataFrame.unionByName, parts).select(
        "window", (F.lit(wanted) - F.col("missing") + F.col("place")).cast("int").alias("rank"), "id", "score")


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score just below.

    ``vectors`` has ``vec_id, embedding, label``; ``is_anchor`` is a condition
    on them. A score is the inner product of the vectors, whose entries times
    ``scale`` are rounded down; higher ones come first, then smaller ids. An
    anchor's positives are the first ``positives`` other rows of its label. A
    negative scores at least ``LEAST_PERCENT`` and at most ``MOST_PERCENT`` of
    the positive; the first ``negatives`` are returned, as ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id or a label, and those whose vector is null or holds a
    null, NaN or infinite entry, take no part. Of rows that repeat an id the
    largest counts. A vector shorter than the longest one ends in zeros. An
    empty table, or one without anchors, gives an empty result. Vectors too
    long for their products to fit a long fail the run.
    """
    spark = vectors.sparkSession
    rows = one_per_id(vectors.filter(is_finite("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()),
                      "embedding", "label")
    rows = stored(rows.select("vec_id", F.col("label").cast("long").alias("label"), as_integers("embedding", scale).alias("x"),
                              is_anchor.alias("is_anchor")), "rows")
    dims = max(longest(rows, "x"), 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in pieces(batches, max(dims, 1_000_000 // ROWS_PER_STEP)):
            x = matrix(batch.column("x"), dims, np.int64)
            yield pa.RecordBatch.from_pydict({
                "ids": [batch.column("vec_id").to_numpy().tobytes()],
                "labels": [batch.column("label").to_numpy().tobytes()], "x": [x.tobytes()],
                "squares": [float((x.astype(float) ** 2).sum())], "longest": [float((x.astype(float) ** 2).sum(axis=1).max())]})

    blocks = stored(rows.mapInArrow(pack, "ids binary, labels binary, x binary, squares double, longest double"), "blocks")
    squares, longest_square = blocks.agg(F.sum("squares"), F.max("longest")).first()
    total, asking = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if not asking:
        return spark.createDataFrame([], schema)
    if longest_square >= 2.0 ** 62:
        raise ValueError("the vectors are too long for scores that fit a long")
    alike = rows.groupBy("label").count().agg(F.sum((F.col("count") / total) ** 2)).first()[0]
    batches = -(-asking * dims // SENT_AT_ONCE)
    batch = F.pmod(F.xxhash64("vec_id", F.lit("batch")), F.lit(batches))
    results = []
    for number in range(batches):
        held = rows.filter(F.col("is_anchor") & (batch == number)).select("vec_id", "label", "x").toArrow().combine_chunks()
        if not len(held):
            continue
        anchors = Anchors(held["vec_id"].to_numpy(), held["label"].to_numpy(), matrix(held["x"].chunk(0), dims, np.int64))
        n = len(anchors.ids)
        norms = np.sqrt((anchors.x.astype(float) ** 2).sum(axis=1))
        spread = np.maximum(norms * np.sqrt(squares / total / dims), 1e-9)
        limit = np.ceil(norms * np.sqrt(longest_square) * (1 + 1e-9)).astype(np.int64) + 1
        first = _filled(blocks, dims, anchors, Windows(np.arange(n), True, limit, -limit, np.full(n, positives),
                                                       np.arange(n)), spread, max(total * alike, 1))
        # A positive below 0 has no scores between its bounds.
        near = first.filter("score >= 0").select("window", "id", "score").toArrow()
        anchor, positive, score = (near[c].to_numpy() for c in ("window", "id", "score"))
        if not len(anchor):
            continue
        windows = Windows(anchor, False, score * MOST_PERCENT // 100, -(-score * LEAST_PERCENT // 100),
                          np.full(len(anchor), negatives), np.arange(len(anchor)))
        found = _filled(blocks, dims, anchors, windows, spread, max(total * (1 - alike), 1))
        names = spark.createDataFrame(pa.table({"window": windows.number, "anchor_id": anchors.ids[anchor],
                                                "positive_id": positive, "positive_score": score}))
        results.append(found.join(names, "window").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")))
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], schema)
