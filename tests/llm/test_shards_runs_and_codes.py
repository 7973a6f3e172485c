"""Sharding, periodic runs and vector codes against plain versions of what they compute."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from boxline.llm import periodic, queries, sharding, vector_codes

DOCS = "doc_id long, text string, source string, shard string, rank int"


def some_documents(n: int) -> list[tuple]:
    """Made-up texts: half of one source, repeated rows, rows without id, text or source."""
    rng = random.Random(n)
    rows = [(i, "é" * rng.randint(0, 9), rng.choice(["hot", "hot", "a", "b", None]), "x", i) for i in range(n)]
    return rows + rows[: n // 3] * 2 + [(None, None, None, None, None)] * (n // 4)


@pytest.mark.parametrize("n", [0, 5, 600])
def test_shards_have_equal_counts_and_the_same_mixture(spark, n):
    rows = some_documents(n)
    plan = sharding.shard_plan(spark.createDataFrame(rows, DOCS).repartition(3), shards=7).collect()
    plain = lambda i, t, s: (str(i), str(s), len((t or "").encode()) + 8, zlib.crc32((t or "").encode()))
    assert Counter((str(r.doc_id), str(r.source), r.size, r.text_crc32) for r in plan) == Counter(plain(*r[:3]) for r in rows)
    sizes = Counter(r.shard for r in plan)
    assert max(sizes.values(), default=0) - min((sizes[k] for k in range(7)), default=0) <= 1
    assert {(r.shard, r.slot) for r in plan} == {(k, i) for k in range(7) for i in range(sizes[k])}
    mixture = Counter((r.source, r.shard) for r in plan)
    for source, total in Counter(r.source for r in plan).items():
        assert all(abs(mixture[source, k] - total / 7) <= 5 for k in range(7))


def test_written_shards_hold_all_rows_in_order(spark, tmp_path):
    rows = some_documents(90)
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("rank", "a.b")
    sharding.write_shards(docs, str(tmp_path / "out"), shards=4)
    found = []
    for k in range(4):
        folder = tmp_path / "out" / f"shard_={k}"
        found.append([tuple(r.values()) for f in sorted(os.listdir(folder)) if f.endswith(".parquet") for r in pq.ParquetFile(folder / f).read().to_pylist()])
    assert Counter(r for shard in found for r in shard) == Counter(rows)
    plan = sorted(sharding.shard_plan(docs, shards=4).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in plan] == [r[0] for shard in found for r in shard]


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Try every start and period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            inside = words[start:end]
            smaller = any(all(a == b for a, b in zip(inside, inside[p:])) for p in range(1, q))
            if end - start >= max(6, 4 * q) and not smaller:
                found.append((start, end - start, q))
            start = max(end - q, start) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a b " * 4, "a b a b a b a", "é " * 9 + "\x0b b"]
    for _ in range(300):
        words = []
        while len(words) < 60:
            words += [rng.choice("ab") for _ in range(rng.randint(1, 9))] * rng.randint(1, 6)
        texts.append(" ".join(words))
    block = " ".join(str(i) for i in range(20_000))
    return texts + [" ".join([block] * 4), "x " * 200_000]


def test_periodic_runs(spark):
    texts = periodic_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = {r.doc_id: r for r in periodic.periodic_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:-2]):
        words = (text or "").split()
        runs = plain_runs(words)
        assert [tuple(r) for r in rows[i].runs] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert [tuple(rows[len(texts) - k].runs[0]) for k in (2, 1)] == [(0, 80_000, 20_000), (0, 200_000, 1)]
    assert rows[len(texts) - 1].collapsed == "x"


def test_longest_run_is_reported(spark):
    texts = ["a a a a a a c b b b b b b", "x y", None]
    rows = queries.collapsed_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(rows[0])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(rows[1])[1:6] == tuple(rows[2])[1:6] == (0, None, None, None, None)


def plain_codes(matrix: np.ndarray, first: np.ndarray, parts: int, rounds: int):
    """Compare every part with every entry."""
    cut, books = np.array_split(matrix, parts, axis=1), np.array_split(first, parts, axis=1)
    nearest = lambda part, book: ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(rounds):
        for part, book in zip(cut, books):
            own = nearest(part, book)
            for k in set(own.tolist()):
                book[k] = part[own == k].sum(axis=0) // (own == k).sum()
    codes = [nearest(part, book) for part, book in zip(cut, books)]
    return np.stack(codes, axis=1), sum(((p - b[c]) ** 2).sum(axis=1) for p, b, c in zip(cut, books, codes))


def test_vector_codes(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(900, 10)) * 0.2 + rng.integers(0, 5, size=(900, 1))
    vectors[300:400] = vectors[200]
    short = rng.normal(size=(5, 2))
    odd = [None, [None] * 10, [float("nan")] * 10, [float("inf")] * 10]
    rows = [(i, v, i % 3, "c") for i, v in enumerate([*vectors.tolist(), *short.tolist(), *odd])]
    table = spark.createDataFrame([*rows, rows[1]], "vec_id long, embedding array<double>, error int, code string").repartition(4)
    coded, books = vector_codes.compress(table, parts=4, entries=20, rounds=3)
    found = {r.row.vec_id: (list(r.code), r.error) for r in coded.collect()}
    assert coded.count() == 906 and sorted(found) == list(range(905))
    for ids, values in ((range(900), vectors[[*range(900), 1]]), (range(900, 905), short)):
        whole = np.floor(values * 256).astype(np.int64)
        codes, errors = plain_codes(whole, whole[:20].copy(), 4, 3)
        assert [found[i] for i in ids] == [(c.tolist(), e) for c, e in zip(codes[: len(ids)], errors)]
    assert {length: [b.shape for b in own] for length, own in books.items()} == {
        10: [(20, 3), (20, 3), (20, 2), (20, 2)], 2: [(5, 1), (5, 1), (5, 0), (5, 0)]
    }


def test_no_vectors(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.count() == 0 and books == {}
