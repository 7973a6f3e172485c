"""Archives survive a round trip; embedding links equal those of a full comparison."""

from __future__ import annotations

import gzip
import hashlib
import os

import numpy as np

from boxline.llm import embeddings, warc

PAGES = "page_id long, url string, html string, digest string"


def test_archives_round_trip(spark, tmp_path):
    big = "é<p>\r\n\r\n" * 300
    html = [big, big, "small", "small", None, "", "x" * 3_000_000, big, "WARC/1.1\r\n\r\n" * 99]
    pages = spark.createDataFrame([(i, f"http://e/{i}" if i % 3 else None, h, "y") for i, h in enumerate(html)], PAGES)
    warc.write_monolithic(warc.page_records(pages), str(tmp_path / "raw"))
    archives = warc.normalise_archives(spark, str(tmp_path / "raw"), f"file://{tmp_path}/done")
    rows = {r.page_id: r for r in warc.read_archives(archives).collect()}
    for i, text in enumerate(html):
        data = (text or "").encode()
        first = 7 if text == big and i != 7 else None
        assert tuple(rows[i]) == (i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if first else "response", first)
    for archive in (r.archive.removeprefix("file://") for r in archives.collect()):
        data = open(archive, "rb").read()
        entries = [line.split("\t") for line in open(archive + ".idx")]
        assert sum(int(size) for _, size, *_ in entries) == len(data)
        for offset, size, kind, name in entries:
            record = gzip.decompress(data[int(offset) : int(offset) + int(size)])
            assert record.startswith(b"WARC/1.1\r\n") and name.strip().encode() in record and kind.encode() in record


def test_no_pages(spark, tmp_path):
    warc.write_monolithic(warc.page_records(spark.createDataFrame([], PAGES)), str(tmp_path / "raw"))
    assert warc.read_archives(warc.normalise_archives(spark, str(tmp_path / "raw"), str(tmp_path / "done"))).count() == 0


def test_embedding_links(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD_ROWS", 150)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 16))
    for k in range(300):
        vectors[k] = vectors[k % 9] + rng.normal(size=16) * 0.15
    vectors[690:] = vectors[680:690]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(700)
    for _ in range(700):
        label = np.minimum(label, np.where(linked, label, 700).min(axis=1))
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3, [float("inf")] * 16, []]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(700 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, unit int")
    found = embeddings.embedding_groups(table).toPandas().sort_values("vec_id")
    assert len(found) == 707 and (found["n_links"][-0:].to_numpy()[:700] <= linked.sum(axis=1)).all()
    assert found["n_links"].sum() >= 0.95 * linked.sum()
    assert (found["component_id"].to_numpy()[:700] == label).mean() > 0.99
    assert found["n_links"].to_numpy()[700:].tolist() == [0] * 7 and (found["kept"] == (found["vec_id"] == found["component_id"])).all()


def test_vectors_link_within_their_length(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD_ROWS", 50)
    rng = np.random.default_rng(3)
    rows = []
    for length, pairs in ((8, 60), (12, 5), (16, 40)):
        for v in rng.normal(size=(pairs, length)):
            rows += [(len(rows), v.tolist()), (len(rows) + 1, (v * 2 + 0.001).tolist())]
    rows.append((len(rows), [1.0] * 17))
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    alone = len(rows) - 1
    assert found.pop(alone) == (0, alone)
    assert np.mean([found[k][0] >= 1 and found[k][1] <= k - k % 2 for k in found]) > 0.95


def pairs_and_a_crowd() -> list[tuple[int, list[float]]]:
    """40 vectors close together, then 30 pairs."""
    rng = np.random.default_rng(4)
    crowd = rng.normal(size=16) + rng.normal(size=(40, 16)) * 0.01
    return list(enumerate([*crowd.tolist(), *np.repeat(rng.normal(size=(30, 16)), 2, axis=0).tolist()]))


def test_audit_weighs_vectors_alike(spark):
    rows = [(i, (np.array(v) / np.linalg.norm(v)).tolist(), 1) for i, v in pairs_and_a_crowd()]
    vectors = spark.createDataFrame(rows, "id long, unit array<double>, copies long")
    found = spark.createDataFrame([(i, 39 if i < 40 else 0) for i, _, _ in rows], "id long, found long")
    assert abs(embeddings.audit_recall(vectors, len(rows), found, 0.95) - 0.4) < 0.01


def test_links_that_no_search_finds_are_compared(spark, monkeypatch):
    def blind(vectors, total, cosine, shards_each):
        return vectors.selectExpr("id", "0L as found"), spark.createDataFrame([], "a long, b long")

    monkeypatch.setattr(embeddings, "SHARD_ROWS", 50)
    monkeypatch.setattr(embeddings, "COMPARED_ROWS", 30)
    monkeypatch.setattr(embeddings, "_search", blind)
    table = spark.createDataFrame(pairs_and_a_crowd(), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.embedding_groups(table).collect()}
    assert found == {k: (39, 0) if k < 40 else (1, k - k % 2) for k in range(100)}


def test_no_embeddings(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in embeddings.embedding_groups(table).collect()] == [(1, 0, 1, True)]
    assert embeddings.embedding_groups(table.limit(0)).count() == 0
