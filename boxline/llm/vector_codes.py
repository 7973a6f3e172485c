"""Compression of vectors to short codes: one codebook per part of the vectors, fitted by Lloyd's method on trees."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxline.util import bounded_broadcast, cut_lineage, ship_package, spread

#: Points in a leaf of a tree over parts, about.
LEAF = 16
#: Codebooks by vector length: for each part position, one row of integers per entry.
Codebooks = dict[int, list[np.ndarray]]


@dataclass
class Tree:
    """A balanced tree over integer points: level ``l`` cuts ``order`` into ``2**l`` stretches.

    Each node keeps the box around its points, and their sum.
    """

    order: np.ndarray
    bounds: list[np.ndarray]
    low: list[np.ndarray]
    high: list[np.ndarray]
    sums: list[np.ndarray]

    @classmethod
    def over(cls, points: np.ndarray, leaf: int) -> Tree:
        n, depth = len(points), max(0, (len(points) // leaf).bit_length() - 1)
        tree = cls(np.arange(n), [np.arange(2**level + 1) * n >> level for level in range(depth + 1)], [], [], [])
        for level, bounds in enumerate(tree.bounds):
            own, starts = points[tree.order], bounds[:-1]
            low, high = np.minimum.reduceat(own, starts), np.maximum.reduceat(own, starts)
            if level < depth:
                # Sort each node along its longest side; its halves are the nodes of the next level.
                node = np.repeat(np.arange(len(starts)), np.diff(bounds))
                side = own[np.arange(n), (high - low).argmax(axis=1)[node]]
                tree.order = tree.order[np.lexsort((side, node))]
            tree.low.append(low)
            tree.high.append(high)
            tree.sums.append(np.add.reduceat(own, starts))
        return tree


def _children(nodes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([2 * nodes, 2 * nodes + 1]), np.concatenate([others, others])


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign integer points to their nearest entries: ``(entry of each point, sums, counts)`` with a row per entry.

    Descends a tree over the points and one over the entries together.  A pair
    of nodes goes once every point is nearer to another entry than to all of
    the pair's.  A node left with a single entry is assigned as a whole, by its
    cached sum; points of leaves left with several are compared one by one, in
    integers.  Of equally near entries the first is taken.
    """
    found = np.zeros(len(parts), np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    if not entries.shape[1]:
        counts[0] = len(parts)
        return found, sums, counts
    points, targets = Tree.over(parts, LEAF), Tree.over(entries, 1)
    here = there = 0  # levels of the two trees
    p = e = np.zeros(1, np.int64)
    while True:
        low, high = points.low[here][p], points.high[here][p]
        near, far = targets.low[there][e], targets.high[there][e]
        least = (np.maximum(0, np.maximum(near - high, low - far)) ** 2).sum(axis=1)
        most = (np.maximum(high - near, far - low) ** 2).sum(axis=1)
        bound = np.full(len(points.low[here]), np.iinfo(np.int64).max)
        np.minimum.at(bound, p, most)
        keep = least <= bound[p]
        p, e = p[keep], e[keep]

        starts, ends = points.bounds[here][:-1], points.bounds[here][1:]
        single = (np.bincount(p, minlength=len(starts))[p] == 1) & (np.diff(targets.bounds[there])[e] == 1)
        for node, entry in zip(p[single].tolist(), targets.order[targets.bounds[there][e[single]]].tolist()):
            found[points.order[starts[node] : ends[node]]] = entry
            sums[entry] += points.sums[here][node]
            counts[entry] += ends[node] - starts[node]
        p, e = p[~single], e[~single]
        if here == len(points.bounds) - 1 and there == len(targets.bounds) - 1:
            break
        if here < len(points.bounds) - 1:
            p, e = _children(p, e)
            here += 1
        if there < len(targets.bounds) - 1:
            e, p = _children(e, p)
            there += 1

    for node in np.unique(p).tolist():
        rows = points.order[starts[node] : ends[node]]
        bounds = targets.bounds[there]
        near = np.sort(np.concatenate([targets.order[bounds[k] : bounds[k + 1]] for k in e[p == node]]))
        best = near[((parts[rows][:, None] - entries[near]) ** 2).sum(axis=2).argmin(axis=1)]
        found[rows] = best
        np.add.at(sums, best, parts[rows])
        np.add.at(counts, best, 1)
    return found, sums, counts


def _by_length(batch: pa.RecordBatch, column: str):
    """The integer vectors of a batch as one matrix per length, with their row numbers."""
    vectors = batch.column(column)
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for length in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == length)
        yield length, rows, values[starts[rows][:, None] + np.arange(length)]


def _first_codebooks(vectors: DataFrame, parts: int, entries: int) -> Codebooks:
    """Start with the vectors that have the smallest ids, a null id last; of vectors sharing an id, with the smallest."""
    ids = vectors.select(F.size("vector").alias("own_length"), F.col("id").alias("own_id")).distinct()
    rank = F.row_number().over(Window.partitionBy("own_length").orderBy(F.col("own_id").asc_nulls_last()))
    ids = ids.withColumn("place", rank).filter(F.col("place") <= entries)
    same = (F.size("vector") == F.col("own_length")) & F.col("id").eqNullSafe(F.col("own_id"))
    first = vectors.join(bounded_broadcast(ids, 1000 * entries), same).groupBy("own_length", "place").agg(F.min("vector").alias("vector"))
    found: dict[int, list] = {}
    for row in first.orderBy("own_length", "place").collect():
        found.setdefault(row["own_length"], []).append(row["vector"])
    return {length: np.array_split(np.array(rows, np.int64), parts, axis=1) for length, rows in found.items()}


def _improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """One round: assign every part to its nearest entry, then move entries to the mean of their parts, rounded down."""

    def assign(batches):
        totals = {length: [(np.zeros_like(b), np.zeros(len(b), np.int64)) for b in own] for length, own in books.items()}
        for batch in batches:
            for length, _, matrix in _by_length(batch, "vector"):
                for k, part in enumerate(np.array_split(matrix, len(books[length]), axis=1)):
                    for total, more in zip(totals[length][k], nearest_entries(part, books[length][k])[1:]):
                        total += more
        rows = [
            (length, k, entry, int(count[entry]), sums[entry].tolist())
            for length, own in totals.items() for k, (sums, count) in enumerate(own) for entry in np.flatnonzero(count).tolist()
        ]
        if rows:
            names = ["length", "part", "entry", "n", "sums"]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in list(zip(*rows))[:4]), pa.array([r[4] for r in rows], pa.list_(pa.int64()))], names)

    sums = vectors.select("vector").mapInArrow(assign, "length long, part long, entry long, n long, sums array<long>")
    each = sums.select("length", "part", "entry", "n", F.posexplode_outer("sums").alias("place", "total"))
    means = each.groupBy("length", "part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    better = {length: [book.copy() for book in own] for length, own in books.items()}
    for row in means.filter("place is not null").collect():
        better[row["length"]][row["part"]][row["entry"], row["place"]] = row["total"] // row["n"]
    return better


def compress(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, Codebooks]:
    """Replace vectors by one codebook index per part; returns the coded rows and the codebooks.

    Components count as integers, ``floor(scale * x)``.  Vectors are cut into
    ``parts`` equal stretches, each with a codebook of its own.  The codebooks
    start as the parts of the ``entries`` vectors with the smallest ids and are
    improved in ``rounds`` rounds over all vectors.

    The rows hold ``row`` (a struct of the input's columns but the vector),
    ``code`` (one byte per part) and ``error``, the squared distance between the
    integer vector and its code's entries.  Rows whose vector is null or holds
    null or non-finite components are left out; repeated rows are all coded.
    Vectors of each length have codebooks of their own; where a length is no
    multiple of ``parts``, the first parts are one component longer.
    Components beyond ``2**27 / scale`` count as that, so that sums stay exact.

    Only codebooks and their sums, ``entries`` rows per part, reach the
    driver.  ``entries`` may be 256 at most.
    """
    ship_package()
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    limit = F.lit(float(1 << 27))
    whole = F.transform(vector_col, lambda x: F.floor(F.greatest(-limit, F.least(limit, x.cast("double") * scale))))
    others = [F.col(f"`{c}`") for c in vectors.columns if c != vector_col]
    usable = vectors.filter(F.col(vector_col).isNotNull() & finite)
    rows = cut_lineage(spread(usable.select(F.struct(*others).alias("row"), F.col(id_col).alias("id"), whole.alias("vector"))), "vector_codes")
    books = _first_codebooks(rows, parts, entries)
    for _ in range(rounds):
        books = _improved(rows, books)

    @F.arrow_udf("struct<code: binary, error: long>")
    def encode(column: pa.Array) -> pa.Array:
        codes, errors = np.empty(len(column), object), np.zeros(len(column), np.int64)
        for length, at, matrix in _by_length(pa.RecordBatch.from_arrays([column], ["vector"]), "vector"):
            found = np.empty((len(at), parts), np.uint8)
            for k, (part, book) in enumerate(zip(np.array_split(matrix, parts, axis=1), books[length])):
                found[:, k] = nearest_entries(part, book)[0]
                errors[at] += ((part - book[found[:, k]]) ** 2).sum(axis=1)
            codes[at] = [row.tobytes() for row in found]
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(errors)], ["code", "error"])

    return rows.select("row", encode("vector").alias("coded")).select("row", "coded.code", "coded.error"), books
