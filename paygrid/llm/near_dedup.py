"""Near-duplicate groups by SuperMinHash signatures.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; groups are the connected components of the links.

1. Documents with equal shingle sets form one class, and one member stands
   for it from here on, so thousands of exact copies cost as much as one.
2. Each class gets a SuperMinHash signature: every shingle spreads increasing
   ranks over the signature in a random order of its own, which lowers the
   variance against independent hashes, and a text stops early once no later
   rank can lower any entry.
3. Equal bands of the signature make classes candidates.
4. Candidates are verified on their full shingle sets, read from the texts.
   First every bucket's members are compared with its most central one, and
   union-find merges what is linked. Members of a bucket that are still apart
   are then all compared, in cells of bounded size that return only links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .tables import stored, texts
from .words import BASE, chunks, mix, shingle_sets

BANDS, ROWS = 32, 6
SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
MEMBERS_PER_CHUNK = 64
SHINGLES_PER_BLOCK = 64_000
COLUMNS = 4096
TRACED_STEPS = 8
SIGNED_CHARS = 500_000


def superminhash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Signatures (one row of ``size`` integers per set) of sets of distinct 64-bit hashes.

    In step ``j`` every element offers ``j`` plus a random fraction to one
    entry that it has not offered to before. A set is finished when all its
    entries are below ``j + 1``. Empty sets keep the highest value throughout.
    """
    lengths = np.array([len(s) for s in sets])
    best = np.full(len(sets) * size, np.iinfo(np.int64).max)
    values = np.concatenate([*sets, np.zeros(0, np.uint64)]).astype(np.uint64)
    owner = np.repeat(np.arange(len(sets)), lengths)
    swaps: list[np.ndarray] = []
    order = None
    starts = np.arange(1, size + 1, dtype=np.uint64) * BASE
    for step in range(size):
        drawn = mix(values + starts[step])
        swap = step + ((drawn >> np.uint64(32)) % np.uint64(size - step)).astype(np.int64)
        if order is None:
            # Follow the few swaps made so far instead of keeping whole permutations.
            entry = swap
            for earlier in range(step - 1, -1, -1):
                entry = np.where(swaps[earlier] == entry, earlier, entry)
            swaps.append(swap)
        else:
            at = np.arange(len(order))
            entry = order[at, swap].astype(np.int64)
            order[at, swap] = order[:, step]
        offer = (step << 32) + (drawn & np.uint64(0xFFFFFFFF)).astype(np.int64)
        np.minimum.at(best, owner * size + entry, offer)
        open_sets = best.reshape(-1, size).max(axis=1) >= (step + 1) << 32
        stay = open_sets[owner]
        if not stay.any():
            break
        if not stay.all():
            values, owner, swaps = values[stay], owner[stay], [s[stay] for s in swaps]
            order = None if order is None else order[stay]
        if step + 1 == TRACED_STEPS:
            order = np.tile(np.arange(size, dtype=np.uint16), (len(values), 1))
            at = np.arange(len(values))
            for earlier, swap in enumerate(swaps):
                order[at, swap], order[:, earlier] = order[:, earlier].copy(), order[at, swap]
            swaps = []
    return best.reshape(-1, size)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, bands``: the set's size, a 128-bit digest of the
    set, and one hash per band of its signature."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            body, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for start, end in chunks(body, SIGNED_CHARS):
                some = list(shingle_sets(body[start:end], width))
                rows = superminhash(some, BANDS * ROWS).reshape(len(some), BANDS, ROWS)
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(some), 1))
                for k in range(ROWS):
                    bands = mix(bands * BASE + rows[:, :, k].astype(np.uint64))
                yield pd.DataFrame({
                    "doc_id": ids[start:end], "n_shingles": [len(s) for s in some],
                    "set_a": _signed(np.array([s.sum() for s in some], np.uint64)),
                    "set_b": _signed(np.array([mix(s).sum() for s in some], np.uint64)),
                    "bands": list(_signed(bands.ravel()).reshape(bands.shape))})

    return texts(docs).mapInPandas(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _verified(pairs: DataFrame, bodies: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the pairs ``(a, b)`` whose full shingle sets are similar enough, merged in each batch.

    Pairs are dealt by ``a`` in chunks of members; each chunk reads the text of
    ``a`` once, so a member with very many partners is neither repeated for
    each of them nor left to one task.
    """
    chunks = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS_PER_CHUNK).alias("n"))
    members = pairs.join(chunks, "a").select(
        "a", F.pmod(F.xxhash64("b"), "n").alias("chunk"), F.col("b").alias("doc_id"))
    heads = members.select("a", "chunk", F.col("a").alias("doc_id")).distinct()
    asked = members.unionByName(heads).join(bodies, "doc_id")
    dealt = asked.repartition("a", "chunk").sortWithinPartitions(
        "a", "chunk", (F.col("doc_id") != F.col("a")).cast("int"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head, held = None, None
        for batch in batches:
            links = []
            sets = shingle_sets(batch["text"].tolist(), width)
            for a, b, own in zip(batch["a"], batch["doc_id"], sets):
                if a == b:
                    head, held = a, own
                    continue
                if head != a:
                    raise ValueError(f"the text of document {a} is missing")
                both = len(np.intersect1d(held, own, assume_unique=True))
                if 100 * both >= percent * (len(held) + len(own) - both):
                    links.append((a, b))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    # In one step, so that a task keeps one worker busy and not two.
    return dealt.mapInPandas(lambda batches: _merge_locally(compare(batches)), "a long, b long")


def _merge_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over one batch of links: at most one link per class is left."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        rows = [(root(x), x) for x in list(parent) if root(x) != x]
        yield pd.DataFrame(rows, columns=["a", "b"], dtype="int64")


def similar_pairs(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of similar enough sets with different labels.

    Shared elements are counted by matrix products over a slice of the
    elements at a time, so memory doesn't grow with the length of the sets.
    """
    names, counts = np.unique(labels, return_counts=True)
    rows = np.flatnonzero(labels != names[counts.argmax()])
    sizes = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], np.repeat(np.arange(len(sets)), sizes)[order]
    shared = np.zeros((len(rows), len(sets)), np.int64)
    for start in range(0, column[-1] + 1, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), column[b - 1] - start + 1), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        shared += (held[rows] @ held.T).astype(np.int64)
    united = sizes[rows][:, None] + sizes - shared
    row, other = np.nonzero((100 * shared >= percent * united) & (labels[rows][:, None] != labels))
    return rows[row], other


def _links_apart(members: DataFrame, bodies: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between members of a bucket that have different labels.

    A bucket is split into blocks by the size of its sets, and every two blocks
    meet in a cell of their own, so no task holds a whole large bucket. Of
    buckets with the same members one is enough.
    """
    kinds = members.groupBy("bucket").agg(
        F.ceil(F.sum("n_shingles") / SHINGLES_PER_BLOCK).cast("int").alias("blocks"),
        F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"),
        F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    apart = kinds.groupBy("x", "y", "blocks").agg(F.min("bucket").alias("bucket"))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    cells = (members.join(apart.select("bucket", "blocks"), "bucket")
             .select("bucket", "id", "label", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     F.col("id").alias("doc_id"), "label"))
    cell = ["bucket", "low", "high"]
    dealt = cells.join(bodies, "doc_id").repartition(*cell).sortWithinPartitions(*cell)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(zip(*(batch[c] for c in cell)), batch["doc_id"], batch["label"],
                           shingle_sets(batch["text"].tolist(), width))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, group in groupby(rows(batches), itemgetter(0)):
            _, ids, labels, sets = zip(*group)
            if len(set(labels)) > 1:
                a, b = similar_pairs(sets, np.array(labels), percent)
                if len(a):
                    found = np.array(ids)
                    yield from _merge_locally(iter([pd.DataFrame({"a": found[a], "b": found[b]})]))

    return dealt.mapInPandas(compare, "a long, b long")


def _link_classes(classes: DataFrame, bodies_of: DataFrame, width: int, percent: int) -> DataFrame:
    """``(node, label)`` for classes linked to others; ``classes`` has ``id, n_shingles, bands``."""
    members = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    # The member in the fullest buckets is most like the others, so it is compared first.
    central = members.groupBy("id").agg(F.sum("n").alias("central"))
    bodies = stored(texts(bodies_of).join(central.select(F.col("id").alias("doc_id")), "doc_id")
                    .dropDuplicates(["doc_id"]), "bodies")
    first = (members.join(central, "id").groupBy("bucket")
             .agg(F.min(F.struct(-F.col("central"), "id")).alias("first")))
    pairs = (members.join(first, "bucket").select(F.col("first.id").alias("a"), F.col("id").alias("b"))
             .filter("a != b").distinct())
    links = stored(_verified(stored(pairs, "pairs"), bodies, width, percent), "links")
    labels = stored(connected_components(links), "labels").withColumnRenamed("node", "id")
    labelled = stored(members.drop("n").join(labels, "id", "left")
                      .withColumn("label", F.coalesce("label", "id")), "labelled")
    more = stored(_links_apart(labelled, bodies, width, percent), "more-links")
    return stored(connected_components(links.unionByName(more)), "groups")


def near_groups(docs: DataFrame, width: int = SHINGLE_WORDS,
                percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Every document with the smallest doc_id reachable over similar documents.

    Returns ``doc_id, n_shingles, component_id, kept``. Documents are linked
    when ``100 * shared >= percent * united`` over their distinct shingles of
    ``width`` words (A-Z lower-cased); a shorter text is one shingle. Null,
    empty and blank texts have no shingles and stay alone. A pair at the
    threshold becomes a candidate with probability above 0.9999.
    """
    signed = stored(signatures(docs, width), "signatures")
    same = (signed.filter("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b")
            .agg(F.min(F.struct("doc_id", "bands")).alias("first")))
    classes = stored(same.select("n_shingles", "set_a", "set_b", F.col("first.doc_id").alias("id"),
                                 F.col("first.bands").alias("bands")), "classes")
    labels = _link_classes(classes, docs, width, percent)
    named = (classes.drop("bands").join(labels.withColumnRenamed("node", "id"), "id", "left")
             .select("n_shingles", "set_a", "set_b", F.coalesce("label", "id").alias("component_id")))
    found = signed.drop("bands").join(named, ["n_shingles", "set_a", "set_b"], "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        (F.col("doc_id") == component).alias("kept"))


def drop_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS,
                     percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One document of each group, with all its columns."""
    kept = near_groups(docs, width, percent).filter("kept").select("doc_id").distinct()
    return docs.join(stored(kept, "kept"), "doc_id", "left_semi").select(docs.columns)
