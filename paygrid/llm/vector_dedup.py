"""Near-duplicate embeddings, found within the cells of a spherical k-means.

1. Cells: directions are fitted on a sample and every vector goes to the cell
   of the nearest one, its home. The number of cells grows with the square
   root of the table, and so do the cells. No two directions are alike, so a
   large group of near copies stays together instead of being cut up.
2. Visits: a pair may lie on both sides of a border, so each vector also
   visits the next nearest cells and is compared with those at home there.
3. Comparison: cosine products of blocks of bounded size. Vectors within half
   the linking angle of their cell's direction are all linked with each other;
   they are counted, not compared, so a cell full of near copies takes no
   quadratic work.
4. Groups: each block returns the number of links of each vector and a few
   links that hold its groups together; connected components join them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .tables import stored
from .vectors import as_lists, is_finite, longest, matrix, one_per_id, pieces

SIMILARITY = 0.95
VISITS = 4
ROUNDS = 4
SAMPLED_PER_CELL = 24
ALIKE = 0.7  # cosine from which two directions are one cell
ROWS_PER_BLOCK = 2048


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows at length one, also those too long or too short to be squared."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _apart(directions: np.ndarray) -> np.ndarray:
    """The directions without those that are like an earlier one."""
    kept = np.zeros((0, directions.shape[1]))
    for start in range(0, len(directions), 256):
        some = directions[start:start + 256]
        some = some[~(some @ kept.T >= ALIKE).any(axis=1)]
        near = np.triu(some @ some.T >= ALIKE, 1)
        own: list[int] = []
        for i in range(len(some)):
            if not near[own, i].any():
                own.append(i)
        kept = np.concatenate([kept, some[own]])
    return kept


def fit_cells(vectors: DataFrame, dims: int, total: int) -> np.ndarray:
    """Directions of about the square root of ``total`` cells, by spherical k-means.

    They are fitted on some ``SAMPLED_PER_CELL`` vectors for each cell, drawn by
    a hash of the id, alike on every run. Each round is one pass over them.
    """
    cells = ceil(sqrt(total))
    draw = F.pmod(F.xxhash64("id", F.lit("cells")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = stored(vectors.withColumn("draw", draw).filter(F.col("draw") <= SAMPLED_PER_CELL * cells / total), "sample")
    first = sample.orderBy("draw", "id").limit(2 * cells).select("embedding").toArrow()
    directions = _apart(_unit(matrix(first["embedding"].combine_chunks(), dims)))[:cells]
    for _ in range(ROUNDS):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(directions)
            for batch in pieces(batches, dims):
                x = _unit(matrix(batch.column("embedding"), dims))
                np.add.at(sums, (x @ directions.T).argmax(axis=1), x)
            cell = np.flatnonzero(np.abs(sums).any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), as_lists(sums[cell])], names=["cell", "sums"])

        parts = sample.mapInArrow(assign, "cell int, sums array<double>").toArrow()
        sums = np.zeros_like(directions)
        np.add.at(sums, parts["cell"].to_numpy(), matrix(parts["sums"].combine_chunks(), dims))
        moved = np.abs(sums).max(axis=1) > 0
        directions[moved] = _unit(sums[moved])
        directions = _apart(directions)
    return directions


def _placed(vectors: DataFrame, directions: np.ndarray, dims: int, similarity: float) -> DataFrame:
    """Every vector with its home and the cells it goes to, home first.

    ``core`` vectors lie within half the linking angle of their home's direction.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(directions)
    near = sqrt((1 + similarity) / 2) + 1e-9
    kept = min(VISITS + 1, len(directions))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max(dims, len(directions))):
            close = _unit(matrix(batch.column("embedding"), dims)) @ sent.value.T
            cells = np.argpartition(-close, kept - 1, axis=1)[:, :kept]
            order = np.argsort(-np.take_along_axis(close, cells, axis=1), axis=1, kind="stable")
            cells = np.take_along_axis(cells, order, axis=1).astype(np.int32)
            best = np.take_along_axis(close, cells[:, :1], axis=1)[:, 0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("embedding"), as_lists(cells), pa.array(best >= near)],
                names=["id", "embedding", "cells", "core"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = vectors.mapInArrow(place, f"id long, embedding {kind}, cells array<int>, core boolean")
    return placed.withColumn("home", F.col("cells")[0])


def held_together(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` members the smallest one reachable over the links ``a``-``b``."""
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compared(placed: DataFrame, dims: int, similarity: float) -> DataFrame:
    """``id, links, other``: of each vector in each pair of blocks, its links and one that holds its group together.

    In each cell, visitors and those at home outside the core ask; all at home
    are asked. Every block of askers meets every block of the asked in a group
    of its own, so no task holds a whole large cell.
    """
    columns = ["id", "embedding", "cells", "core", "home"]
    asked = placed.select(*columns, F.col("home").alias("cell"), F.lit(False).alias("asks"))
    asking = (placed.select(*columns, F.explode("cells").alias("cell")).filter("cell != home or not core")
              .withColumn("asks", F.lit(True)))
    rows = asked.unionByName(asking)
    sizes = rows.groupBy("cell").agg(*[
        F.ceil(F.count_if(F.col("asks") == asks) / ROWS_PER_BLOCK).cast("int").alias(name)
        for name, asks in (("askers", True), ("asked", False))]).filter("askers > 0 and asked > 0")
    own, met = (F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)) for a, b in (("askers", "asked"), ("asked", "askers")))
    dealt = rows.join(stored(sizes, "cells"), "cell").select(
        *columns, "cell", "asks", F.pmod(F.xxhash64("id"), own).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), met - 1)).alias("met"))
    first, second = (F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)) for a, b in (("own", "met"), ("met", "own")))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, home, core, asks = (group[c].to_numpy() for c in ("id", "home", "core", "asks"))
        cells = matrix(group["cells"].chunk(0), len(group["cells"][0]), np.int32)
        x, cell = _unit(matrix(group["embedding"].chunk(0), dims)), group["cell"][0].as_py()
        askers, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        a, b = np.nonzero(x[askers] @ x[others].T >= similarity)
        a, b = askers[a], others[b]
        guest = home[a] != cell
        # A visitor's link that is found in the visitor's home too counts in the smaller cell.
        twice = guest & (home[a] < cell) & (cells[b] == home[a][:, None]).any(axis=1)
        counts = (ids[a] != ids[b]) & ~twice
        a, b, guest = a[counts], b[counts], guest[counts]
        # Those at home outside the core ask for themselves.
        links = np.bincount(a, minlength=len(ids)) + np.bincount(b[guest | core[b]], minlength=len(ids))
        label = held_together(a, b, len(ids))
        told = np.flatnonzero((links > 0) | (label != np.arange(len(ids))))
        return pa.table({"id": ids[told], "links": links[told], "other": ids[label[told]]})

    return (dealt.select(*columns, "cell", "asks", first.alias("first"), second.alias("second"))
            .groupBy("cell", "first", "second").applyInArrow(compare, "id long, links long, other long"))


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every vector with its number of near copies and the smallest id of its group.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors are linked when their cosine, in double precision, is at least
    ``similarity``. Returns ``vec_id, n_links, component_id, kept``, one row
    for each ``vec_id``: of rows that repeat one, the largest vector counts.
    Null, empty and zero vectors, those with a null, NaN or infinite entry and
    those without an id are linked with nothing. A vector shorter than the
    longest one ends in zeros. An empty table gives an empty result.
    """
    single = stored(one_per_id(vectors, "embedding"), "vectors")
    linked = single.filter(is_finite("embedding") & F.exists("embedding", lambda c: c != 0) & F.col("vec_id").isNotNull()
                           ).withColumnRenamed("vec_id", "id")
    dims, total = longest(linked, "embedding"), linked.count()
    ids = single.select("vec_id", F.lit(0).cast("long").alias("links"), F.lit(None).cast("long").alias("label"))
    if total:
        placed = stored(_placed(linked, fit_cells(linked, dims, total), dims, similarity), "placed")
        found = stored(_compared(placed, dims, similarity), "links")
        cores = placed.filter("core").groupBy("home").agg(F.min("id").alias("first"), (F.count("*") - 1).alias("links"))
        core = placed.filter("core").select("home", "id").join(cores, "home").select("id", "links", F.col("first").alias("other"))
        found = found.unionByName(core)
        groups = connected_components(found.filter("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")))
        ids = (ids.unionByName(found.select(F.col("id").alias("vec_id"), "links", F.lit(None).cast("long").alias("label")))
               .unionByName(groups.select(F.col("node").alias("vec_id"), F.lit(0).cast("long").alias("links"), "label")))
    component = F.coalesce(F.min("label"), F.col("vec_id"))
    return ids.groupBy("vec_id").agg(F.sum("links").alias("n_links"), component.alias("component_id"),
                                     F.col("vec_id").eqNullSafe(component).alias("kept"))
