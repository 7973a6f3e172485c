"""Near-duplicate embeddings by searching a robust-pruned neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.llm.components import connected_components, spanning_links
from boxline.util import cut_lineage, ship_package, spread

#: Vectors in one shard's graph, about; larger shards are built and searched in blocks of this many.
SHARD_ROWS = 2_000
#: Vectors that search one block together.
QUERY_ROWS = 4_000
#: Centroids at most, so that their broadcast stays below 64 MB at 128 dimensions.
MAX_CENTROIDS = 65_536
#: Vectors that centroids are fitted on at most.
SAMPLE_ROWS = 20_000
#: Neighbours kept per vector and shard, and candidates they are chosen from.
DEGREE, NEAREST, FAR = 24, 48, 48
#: How much nearer a kept neighbour must be to a candidate than the vector itself, to make it superfluous.
SLACK = 1.2
BEAM = 24
STARTS = 8
#: Vectors whose links are counted by brute force to audit a search.
AUDIT_ROWS = 500
#: Shards per vector in one search after the other, while the audit finds too few links.
OVERLAPS = (3, 6, 12, 24)
#: Vectors that all others are compared with at a time where no search finds enough: 20 MB at 128 dimensions.
COMPARED_ROWS = 20_000
#: Columns of what a search finds.
FOUND = "id long, found long, other long"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit_centroids(sample: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """Spherical k-means on unit vectors; centroids that come to lie close together are merged.

    A crowd of near-equal vectors thus stays in one shard, whatever its share.
    """
    rng = np.random.default_rng(seed)
    centres = sample[rng.permutation(len(sample))[:k]]
    for _ in range(4):
        home = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(sample, -(-len(sample) // 1000))])
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    kept: list[int] = []
    for i in range(len(centres)):
        if not kept or (centres[kept] @ centres[i]).max() < 0.9:
            kept.append(i)
    return centres[kept]


def robust_neighbours(units: np.ndarray, seed: int = 0) -> Iterator[tuple[int, np.ndarray]]:
    """Neighbour lists of a navigable graph over unit vectors.

    Candidates are each vector's nearest and some at random.  The nearest is
    kept and strikes out every candidate that is clearly nearer to it than to
    the vector; so on with the next, up to ``DEGREE``.
    """
    n = len(units)
    rng = np.random.default_rng(seed)
    cosines = units @ units.T
    np.fill_diagonal(cosines, -2)
    near = np.argpartition(-cosines, min(NEAREST, n - 1), axis=1)[:, :NEAREST]
    pool = np.concatenate([near, rng.integers(0, n, (n, FAR))], axis=1)
    away = 1 - np.take_along_axis(cosines, pool, axis=1)
    away[pool == np.arange(n)[:, None]] = np.inf
    order = np.argsort(away, axis=1)
    pool, away = np.take_along_axis(pool, order, axis=1), np.take_along_axis(away, order, axis=1)
    np.fill_diagonal(cosines, 1)
    kept = [[] for _ in range(n)]
    rows = np.arange(n)
    for _ in range(DEGREE):
        first = np.argmin(away, axis=1)
        some = np.isfinite(away.min(axis=1))
        rows, pool, away, first = rows[some], pool[some], away[some], first[some]
        if not len(rows):
            break
        chosen = pool[np.arange(len(rows)), first]
        for row, other in zip(rows.tolist(), chosen.tolist()):
            kept[row].append(other)
        away[SLACK * (1 - cosines[chosen[:, None], pool]) <= away] = np.inf
        away[pool == chosen[:, None]] = np.inf
    yield from enumerate(map(np.array, kept))


def range_search(queries: np.ndarray, units: np.ndarray, links: np.ndarray, starts: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with at least ``cosine``, found by walking the graph.

    ``links`` holds each vector's neighbours, filled up with -1.  Every query
    moves greedily from the starts towards itself, keeping its best ``BEAM``
    vectors; then the range expands: the neighbours of every vector in range
    are looked at too, until no new one is in range.
    """
    seen = np.zeros((len(queries), len(units) + 1), bool)
    seen[:, -1] = True

    def look(q: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pairs not looked at before, with their cosines."""
        new = ~seen[q, v]
        pairs = np.unique(q[new] * len(seen[0]) + v[new])
        q, v = np.divmod(pairs, len(seen[0]))
        seen[q, v] = True
        return q, v, np.einsum("ij,ij->i", queries[q], units[v])

    everyone = np.arange(len(queries))
    q, v, near = look(np.repeat(everyone, len(starts)), np.tile(starts, len(queries)))
    beam_q, beam_v, beam_c, walked = q, v, near, np.zeros(len(q), bool)
    hits = [(q[near >= cosine], v[near >= cosine])]
    while not walked.all():
        # The best vector of each beam that was not walked from yet.
        open_ = np.flatnonzero(~walked)
        ranked = open_[np.lexsort((-beam_c[open_], beam_q[open_]))]
        best = ranked[np.append(True, beam_q[ranked[1:]] != beam_q[ranked[:-1]])]
        walked[best] = True
        q, v, near = look(np.repeat(beam_q[best], links.shape[1]), links[beam_v[best]].ravel())
        hits.append((q[near >= cosine], v[near >= cosine]))
        beam_q, beam_v, beam_c = np.append(beam_q, q), np.append(beam_v, v), np.append(beam_c, near)
        walked = np.append(walked, np.zeros(len(q), bool))
        ranked = np.lexsort((-beam_c, beam_q))
        place = np.arange(len(ranked)) - np.searchsorted(beam_q[ranked], beam_q[ranked])
        keep = ranked[place < BEAM]
        beam_q, beam_v, beam_c, walked = beam_q[keep], beam_v[keep], beam_c[keep], walked[keep]
    edge = tuple(map(np.concatenate, zip(*hits)))
    found = [edge]
    while len(edge[0]):
        fresh = []
        for part in np.array_split(np.arange(len(edge[0])), -(-len(edge[0]) // 50_000)):
            q, v, near = look(np.repeat(edge[0][part], links.shape[1]), links[edge[1][part]].ravel())
            fresh.append((q[near >= cosine], v[near >= cosine]))
        edge = tuple(map(np.concatenate, zip(*fresh)))
        found.append(edge)
    return tuple(map(np.concatenate, zip(*found)))


def _starts(units: np.ndarray) -> np.ndarray:
    """The medoid, and vectors far from it and from each other."""
    starts = [int((units @ units.mean(axis=0)).argmax())]
    nearest = units @ units[starts[0]]
    while len(starts) < min(STARTS, len(units)):
        starts.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[starts[-1]])
    return np.unique(starts)


def _told(ids: np.ndarray, sums: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Rows ``FOUND``: each vector's sum of copies linked, and enough of the links ``a - b`` to connect the same."""
    a, b = spanning_links(a, b) if len(a) else (np.empty(0, np.int64),) * 2
    return pa.table({"id": np.append(ids, a), "found": np.append(sums.astype(np.int64), 0 * a), "other": np.append(ids, b)})


def _sums_and_links(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    return found.groupBy("id").agg(F.sum("found").alias("found")), found.select(F.col("id").alias("a"), F.col("other").alias("b"))


def _search(vectors: DataFrame, total: int, cosine: float, shards_each: int) -> tuple[DataFrame, DataFrame]:
    """One build and search: ``(id, found)`` sums of copies linked, and connecting links ``(a, b)``."""
    share = min(1.0, SAMPLE_ROWS / total)
    sample = vectors.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).select("unit").toArrow()
    units = _matrix(sample["unit"]) if len(sample) else _matrix(vectors.limit(1).select("unit").toArrow()["unit"])
    centres = fit_centroids(units, min(MAX_CENTROIDS, len(units), -(-total * shards_each // SHARD_ROWS)))
    each = min(shards_each, len(centres))

    @F.arrow_udf("array<int>")
    def nearest_shards(units: pa.Array) -> pa.Array:
        parts = np.array_split(_matrix(units), -(-len(units) // 500))
        near = np.concatenate([np.argpartition(-(p @ centres.T), each - 1, axis=1)[:, :each] for p in parts])
        return pa.FixedSizeListArray.from_arrays(pa.array(np.sort(near, axis=1).ravel().astype(np.int32)), each).cast(pa.list_(pa.int32()))

    placed = cut_lineage(spread(vectors).withColumn("shards", nearest_shards("unit")), "embeddings")
    sizes = placed.select(F.explode("shards").alias("shard")).groupBy("shard").count()
    sizes = F.broadcast(sizes.select("shard", F.ceil(F.col("count") / SHARD_ROWS).cast("int").alias("blocks"), F.ceil(F.col("count") / QUERY_ROWS).cast("int").alias("parts")))
    members = placed.withColumn("shard", F.explode("shards")).join(sizes, "shard")
    nodes = members.withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))

    def build(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        lists = [(ids[i], ids[own]) for i, own in robust_neighbours(_matrix(table["unit"]))] if len(ids) > 1 else []
        a = np.concatenate([np.full(len(own), i) for i, own in lists] or [np.empty(0, np.int64)])
        b = np.concatenate([own for _, own in lists] or [np.empty(0, np.int64)])
        return pa.table({"id": np.append(a, b), "near": np.append(b, a)})

    graph = nodes.select("shard", "block", "id", "unit").groupBy("shard", "block").applyInArrow(build, "id long, near long")
    graph = cut_lineage(graph.groupBy("id").agg(F.collect_set("near").alias("near")), "embeddings")

    keys = ["shard", "block", "part"]
    stored = nodes.join(graph, "id", "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asking = members.withColumn("part", F.expr("cast(pmod(xxhash64(id, 1), parts) as int)")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def search(key: tuple, table: pa.Table, asked: pa.Table) -> pa.Table:
        empty = pa.table({"id": pa.array([], pa.int64()), "found": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
        if not len(table) or not len(asked):
            return empty
        table = table.sort_by("id")
        ids, units, copies, shards = table["id"].to_numpy(), _matrix(table["unit"]), table["copies"].to_numpy(), _matrix(table["shards"])
        near = table["near"].combine_chunks()
        others = near.flatten().to_numpy()
        owner = np.repeat(np.arange(len(ids)), np.nan_to_num(pa.compute.list_value_length(near).fill_null(0).to_numpy()).astype(int))
        place = np.minimum(np.searchsorted(ids, others), len(ids) - 1)
        inside = ids[place] == others
        owner, place = owner[inside], place[inside]
        column = np.arange(len(owner)) - np.searchsorted(owner, owner)
        links = np.full((len(ids), int(column.max(initial=0)) + 1), -1)
        links[owner, column] = place
        starts, results = _starts(units), []
        for at in range(0, len(asked), 1000):
            part = asked.slice(at, 1000)
            q, v = range_search(_matrix(part["unit"]), units, links, starts, cosine)
            # Of the shards that both vectors lie in, the lowest counts the pair.
            mine, theirs = _matrix(part["shards"])[q], shards[v]
            both = np.where((mine[:, :, None] == theirs[:, None, :]).any(axis=2), mine, np.iinfo(np.int32).max)
            own = part["id"].to_numpy()
            counts = (both.min(axis=1) == key[0].as_py()) & (own[q] != ids[v])
            q, v = q[counts], v[counts]
            results.append(_told(own, np.bincount(q, copies[v], len(own)), own[q], ids[v]))
        return pa.concat_tables(results)

    columns = ["id", "unit", "shards"]
    found = stored.select(*keys, *columns, "copies", "near").groupBy(*keys).cogroup(asking.select(*keys, *columns).toDF(*keys, *columns).groupBy(*keys))
    return _sums_and_links(cut_lineage(found.applyInArrow(search, FOUND), "embeddings"))


def audit_recall(vectors: DataFrame, total: int, found: DataFrame, cosine: float) -> float:
    """Share of its links that a search found per vector, on average over about ``AUDIT_ROWS`` vectors.

    Links are counted against all vectors.  Every vector that has links weighs
    the same, so members of a large group don't hide what others lose.
    """
    share = min(1.0, AUDIT_ROWS / total)
    asked = vectors.filter(F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(1 << 30)) < share * (1 << 30))
    asked = asked.select("id", "unit").join(found, "id").limit(2 * AUDIT_ROWS).toArrow()
    if not len(asked):
        return 1.0
    ids, units = asked["id"].to_numpy(), _matrix(asked["unit"])

    def count(batches):
        sums = np.zeros(len(ids), np.int64)
        for batch in batches:
            own, copies = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            linked = (units @ _matrix(batch.column(1)).T >= cosine) & (ids[:, None] != own[None, :])
            sums += linked @ copies
        yield pa.RecordBatch.from_pydict({"id": ids, "links": sums})

    true = vectors.select("id", "unit", "copies").mapInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links")).toPandas()
    there = dict(zip(true["id"], true["links"]))
    links = np.array([there[i] for i in ids.tolist()])
    some = links > 0
    return float((np.minimum(asked["found"].to_numpy(), links)[some] / links[some]).mean()) if some.any() else 1.0


def _compare_lengths(vectors: DataFrame, cosine: float) -> tuple[DataFrame, DataFrame]:
    """Like ``_search``, by comparing all vectors of each length; for lengths that fit one block."""

    def compare(table: pa.Table) -> pa.Table:
        ids, units = table["id"].to_numpy(), _matrix(table["unit"])
        linked = units @ units.T >= cosine
        np.fill_diagonal(linked, False)
        return _told(ids, linked @ table["copies"].to_numpy(), *(ids[k] for k in np.nonzero(linked)))

    found = vectors.select("length", "id", "unit", "copies").groupBy("length").applyInArrow(compare, FOUND)
    return _sums_and_links(cut_lineage(found, "embeddings"))


def _search_length(vectors: DataFrame, total: int, cosine: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """Search vectors of one length with growing overlap until an audit finds ``recall``, or else compare them all."""
    for shards_each in OVERLAPS:
        found, links = _search(vectors, total, cosine, shards_each)
        if audit_recall(vectors, total, found, cosine) >= recall:
            return found, links
    return _compare_all(vectors, total, cosine)


def _compare_all(vectors: DataFrame, total: int, cosine: float) -> tuple[DataFrame, DataFrame]:
    """Like ``_search``, by comparing every vector with every other, one block of them after the other."""
    blocks, tables = -(-total // COMPARED_ROWS), []
    for block in range(blocks):
        own = vectors.filter(F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)) == block).select("id", "unit", "copies").toArrow()
        if not len(own):
            continue
        ids, units, copies = own["id"].to_numpy(), _matrix(own["unit"]), own["copies"].to_numpy()

        def compare(batches, ids=ids, units=units, copies=copies):
            for batch in batches:
                for at in range(0, len(batch), 500):
                    part = batch.slice(at, 500)
                    asked = part.column(0).to_numpy()
                    q, v = np.nonzero(_matrix(part.column(1)) @ units.T >= cosine)
                    other = asked[q] != ids[v]
                    q, v = q[other], v[other]
                    yield from _told(asked, np.bincount(q, copies[v], len(asked)), asked[q], ids[v]).to_batches()

        tables.append(cut_lineage(spread(vectors.select("id", "unit")).mapInArrow(compare, FOUND), "embeddings"))
    return _sums_and_links(reduce(DataFrame.unionByName, tables))


def embedding_groups(
    rows: DataFrame, cosine: float = 0.95, recall: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, and group them in chains.

    Returns one row per row of ``rows``: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id that links reach) and
    ``kept`` (whether that is its own).  Vectors that are null, zero or hold a
    null or non-finite component link with nothing; the others link with
    vectors of their own length.  Rows that repeat an id are alike; a row
    without an id links with nothing.

    Equal vectors are searched once, with their number.  Lengths that few
    vectors have are compared in full.  Of the others, each vector goes to
    the shards of its nearest centroids; the shards' neighbour lists are united
    into one graph, which each vector then searches, shard by shard.  Every
    link is verified by its cosine in double precision, so none is false; how
    many are missed is audited by brute force on a sample, and while that finds
    less than ``recall`` of a vector's links on average, the search is repeated
    with twice the overlap.  Where the widest search finds too few as well, all
    vectors of that length are compared, which takes time with their square.
    """
    ship_package()
    wide = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("wide", F.lit(0.0), lambda s, x: s + x * x))
    fine = F.col("vec_id").isNotNull() & F.forall("wide", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.select(F.col(id_col).cast("long").alias("vec_id"), wide.alias("wide")).filter(fine).withColumn("norm", norm).filter("norm > 0")
    usable = usable.select("vec_id", F.transform("wide", lambda x: x / F.col("norm")).alias("unit"))
    same = cut_lineage(usable.withColumn("digest", F.sha2(F.array_join("unit", ",").cast("binary"), 256)), "embeddings")
    vectors = same.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("unit").alias("unit"))
    vectors = cut_lineage(vectors.withColumn("length", F.size("unit")), "embeddings")
    totals = vectors.groupBy("length").count()
    many = {r["length"]: r["count"] for r in totals.filter(F.col("count") > SHARD_ROWS).collect()}
    names = rows.select(F.col(id_col).cast("long").alias("vec_id"))
    if vectors.isEmpty():
        return names.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    parts = [_compare_lengths(vectors.filter(~F.col("length").isin(list(many))), cosine)]
    parts += [_search_length(vectors.filter(F.col("length") == n).drop("digest", "length"), many[n], cosine, recall) for n in sorted(many)]
    found, links = (reduce(DataFrame.unionByName, tables) for tables in zip(*parts))
    chains = connected_components(links)
    told = vectors.join(found, "id").join(chains, F.col("id") == F.col("node"), "left").select(
        "digest", (F.col("found") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    told = same.select("vec_id", "digest").join(told, "digest").drop("digest").distinct()
    return names.join(told, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
