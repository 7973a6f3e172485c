"""Counts of candidates against a nested loop."""

from __future__ import annotations

import random

import numpy as np
import pytest

from boxline.operators import coverage
from tests.test_matching import brute, random_period

ENTRY = "market bigint, type string, id string, from_date bigint, to_date bigint, teu bigint"


@pytest.mark.parametrize("count", [1, 7, 900])
def test_preceding_entries(count):
    rng = np.random.default_rng(count)
    asked = rng.random(count) < 0.5
    numbers = [rng.integers(0, top, count) for top in (3, 40, 2**40)]
    weights = [np.where(asked, 0, rng.integers(1, 9, count)) for _ in range(3)]
    want = []
    for i in np.flatnonzero(asked):
        under = ~asked & np.logical_and.reduce([n <= n[i] for n in numbers])
        want.append((weights[0][under].sum(), weights[1][under].sum(), weights[2][under].max(initial=0)))
    assert list(zip(*coverage.preceding(asked, numbers, weights))) == want


@pytest.mark.parametrize("part_rows", [400, 100_000])
def test_counts_equal_nested_loop(spark, monkeypatch, part_rows):
    monkeypatch.setattr(coverage, "BLOCKS", 5)
    rng = random.Random(part_rows)
    entries = [(rng.choice([1, 1, 1, 2]), rng.choice(["Supply", "Demand"]), f"e{i}", *random_period(rng), rng.randint(0, 9)) for i in range(900)]
    entries += [(1, "Supply", f"copy{i}", 20700, 20800, 4) for i in range(500)]
    requests = [(s, rng.choice([1, 1, 1, 2, 3]), rng.choice(["Supply", "Demand", "Offer"]), *random_period(rng), rng.randint(0, 9)) for s in range(1200)]
    requests += [(s, 1, "Demand", 20750, 20760, 4) for s in range(1200, 1700)]
    book = spark.createDataFrame([*entries, (1, "Supply", "open", None, 5, 1)], ENTRY)
    keyed = spark.createDataFrame(requests, "seq bigint, market bigint, type string, from_date bigint, to_date bigint, teu bigint")
    found = {}
    for s, _, _, teu in brute([(s, m, "Supply" if t == "Demand" else "Demand", f, to, q) for s, m, t, f, to, q in requests], entries):
        found.setdefault(s, []).append(teu)
    want = {(s, m, len(found.get(s, [])), sum(found.get(s, [])), max(found.get(s, []), default=None)) for s, m, *_ in requests}
    got = coverage.candidate_counts(keyed, book, part_rows).collect()
    assert len(got) == len(requests)
    assert {tuple(row) for row in got} == want
