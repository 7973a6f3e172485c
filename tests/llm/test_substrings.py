"""Repeated byte strings are found exactly: compared with counting every string."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from boxline.llm import substrings


def counted(texts: list[str | None], length: int) -> list[tuple[int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    strings = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    rows = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if strings[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return rows


@pytest.mark.parametrize("seed", range(20))
def test_repeated_places_of_random_texts(seed):
    rng = np.random.default_rng(seed)
    codes = rng.integers(0, rng.integers(1, 5), rng.integers(1, 300))
    length = int(rng.integers(1, 60))
    around = np.resize(codes, len(codes) + length)
    strings = [tuple(around[i : i + length]) for i in range(len(codes))]
    count = Counter(strings)
    assert substrings.repeated_places(codes, length).tolist() == [count[s] > 1 for s in strings]


@pytest.mark.parametrize("surroundings", [2_000, 2])
def test_documents_lose_what_repeats(spark, monkeypatch, surroundings):
    monkeypatch.setattr(substrings, "SURROUNDINGS", surroundings)
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared, common = prose(450), prose(190)
    texts = [prose(300) + shared + prose(50), shared[100:] + prose(700), None, "", "a" * 900, prose(199), shared, shared]
    texts += [prose(150) + common + prose(150) for _ in range(12)]
    texts += [texts[8][:340] + prose(90), texts[1], "xy" * 101]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, anchor string")
    rows = {r.doc_id: r for r in substrings.drop_repeated_strings(docs).collect()}
    assert [(rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) for i in range(len(texts))] == counted(texts, 200)


def test_no_documents(spark):
    assert substrings.drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
