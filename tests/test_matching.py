"""The binned candidate join against a nested loop, and the replay rules in Spark."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boxline.operators import allocation as al
from boxline.operators import first_fit as ff
from tests import ledger_model as lm

BIG = 2**62


def random_period(rng):
    kind = rng.random()
    f = rng.randint(20600, 20900)
    if kind < 0.6:
        return f, f + rng.randint(0, 120)
    if kind < 0.75:
        return f, f - rng.randint(1, 30)  # inverted
    if kind < 0.85:
        ms = f * 86_400_000
        return ms, ms + rng.randint(0, 90) * 86_400_000  # epoch milliseconds
    if kind < 0.95:
        return rng.randint(-BIG, 0), rng.randint(0, BIG)  # extremely long
    return f, f


def brute(requests, entries):
    out = set()
    for s, m, side, f, t, q in requests:
        for em, ety, eid, ef, et, eq in entries:
            if em == m and ety == side and eq >= q and ef <= f and et >= t:
                out.add((s, m, eid, eq))
    return out


def first_of(requests, entries):
    fits = {}
    for s, m, eid, eq in brute(requests, entries):
        fits[s] = min(fits.get(s, (eid, eq)), (eid, eq))
    return fits


# Posts are "id type from to teu", in seq order from 1; matches "seq: (id, remaining)".
RULES = {
    "basic": ("s1 Supply 0 100 10; d1 Demand 10 20 4", {2: ("s1", 6)}),
    "equal bounds": ("s1 Supply 10 20 4; d1 Demand 10 20 4", {2: ("s1", 0)}),
    "overlap only": ("s1 Supply 0 15 10; d1 Demand 10 20 4", {}),
    "late supply": ("d1 Demand 10 20 4; s1 Supply 0 100 10", {}),
    "reverse": ("d1 Demand 0 100 10; s1 Supply 10 20 4", {2: ("d1", 6)}),
    "no splitting": ("s1 Supply 0 100 3; s2 Supply 0 100 3; d1 Demand 10 20 4", {}),
    "id order": ("9 Supply 0 100 4; 10 Supply 0 100 50; d1 Demand 10 20 4", {3: ("10", 46)}),
    "skip then fit": ("s1 Supply 0 100 10; s2 Supply 0 100 10; d1 Demand 10 20 6; d2 Demand 10 20 6; "
                      "d3 Demand 10 20 4", {3: ("s1", 4), 4: ("s2", 4), 5: ("s1", 0)}),
    "disjoint dates": ("s1 Supply 0 100 10; d1 Demand 10 20 6; d2 Demand 50 60 6", {2: ("s1", 4)}),
    "matched again": ("s1 Supply 0 100 10; d1 Demand 10 20 4; s2 Supply 12 18 3", {2: ("s1", 6), 3: ("d1", 1)}),
    "zero teu": ("s1 Supply 0 100 0; d1 Demand 10 20 0", {2: ("s1", 0)}),
    "repost": ("s1 Supply 0 100 10; d1 Demand 10 20 4; d1 Demand 10 20 4", {2: ("s1", 6), 3: ("s1", 2)}),
    "refill": ("s1 Supply 0 100 10; d1 Demand 10 20 4; s1 Supply 0 100 10", {2: ("s1", 6)}),
    "other type": ("d1 Demand 0 100 10; x1 demand 10 20 4", {2: ("d1", 6)}),
    "inverted": ("s1 Supply 6 7 5; d1 Demand 10 5 1", {2: ("s1", 4)}),
}

FINAL = {
    "skip then fit": {"s1": 0, "s2": 4, "d1": 6, "d2": 6, "d3": 4},
    "refill": {"s1": 10, "d1": 4},
    "matched again": {"s1": 6, "d1": 1, "s2": 3},
}


def posts_frame(spark, text, market=1):
    rows = []
    for i, p in enumerate(text.split(";"), start=1):
        id_, t, f, to, q = p.split()
        rows.append((i, f"tx{i}", market, t, id_, "v", int(f), int(to), int(q), "", False))
    return spark.createDataFrame(
        rows, "seq bigint, tx_id string, market bigint, type string, id string, vendor string, from_date bigint, "
        "to_date bigint, teu bigint, constraints string, posted_id_empty boolean")


@pytest.mark.parametrize("name", list(RULES))
def test_replay_rules(spark, name):
    text, want = RULES[name]
    posts = posts_frame(spark, text)
    out = al.replay(posts).where(F.col("row_kind") == "probe").collect()
    got = {r.seq: (r.id, r.teu) for r in out if r.id is not None}
    assert got == want
    if name in FINAL:
        entries = {r.id: r.teu for r in al.replay(posts).where(F.col("row_kind") == "entry").collect()}
        for k, v in FINAL[name].items():
            if k in entries:
                assert entries[k] == v


def test_markets_are_independent(spark):
    a = posts_frame(spark, RULES["skip then fit"][0], market=1)
    b = posts_frame(spark, RULES["skip then fit"][0], market=2).withColumn("seq", F.col("seq") + 100)
    out = al.replay(a.unionByName(b)).where((F.col("row_kind") == "probe") & F.col("id").isNotNull()).collect()
    assert sorted((r.market, r.seq, r.id, r.teu) for r in out) == sorted(
        [(1, 3, "s1", 4), (1, 4, "s2", 4), (1, 5, "s1", 0), (2, 103, "s1", 4), (2, 104, "s2", 4), (2, 105, "s1", 0)]
    )


def test_replay_in_id_ranges_equals_one_pass(spark):
    """Cutting books into id ranges of 7 entries changes no outcome."""
    from boxline.operators import requests as rq
    from boxline.plans import ledger
    from tests.rows import data_root

    root = data_root("sf0.001")
    posts = rq.keyed_posts(ledger._invocations(spark, root))
    initial = ledger._stored(spark, root)
    one = al.replay(posts, initial).collect()
    ranged = al.replay(posts, initial, max_entries=7).collect()
    key = lambda r: (r.market, r.side, r.row_kind, r.seq or -1, r.id or "", r.teu or -1, r.version or -1)
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, ranged), key=str)
    assert len(one) == len(ranged) and len({key(r) for r in one}) == len(one)


POSTS = ("seq bigint, tx_id string, market bigint, type string, id string, vendor string, from_date bigint, "
         "to_date bigint, teu bigint, constraints string, posted_id_empty boolean")


def random_posts(rng, n, seasons, bridges):
    """Posts whose periods lie in separate seasons, but for a share of ``bridges`` between neighbours."""
    posts = []
    for seq in range(1, n + 1):
        start = rng.randrange(seasons) * 1000 + rng.randint(0, 30)
        end = start + rng.randint(-8, 30) + (1000 if rng.random() < bridges else 0)
        posts.append({"seq": seq, "tx_id": "t", "market": 7, "type": rng.choice(["Supply", "Demand", "Demand", "Offer"]),
                      "id": str(rng.randrange(n)), "vendor": "v", "from_date": start, "to_date": end, "teu": rng.randint(0, 9),
                      "constraints": "", "posted_id_empty": False})
    return posts


@pytest.mark.parametrize("n, seasons, bridges", [(900, 100, 0.0), (600, 40, 0.02), (300, 2, 0.3)])
def test_replay_by_date_islands_equals_serial_replay(spark, n, seasons, bridges):
    posts = random_posts(random.Random(n), n, seasons, bridges)
    whole = lm.replay(posts, None)
    out = al.replay(spark.createDataFrame([tuple(p.values()) for p in posts], POSTS)).collect()
    assert {r.seq: (r.id, r.teu) for r in out if r.row_kind == "probe"} == {s: o[:2] for s, o in whole.outcomes.items()}
    assert {(r.side, r.id): r.teu for r in out if r.row_kind == "entry"} == {
        key[1:]: e["teu"] for key, e in whole.book.items() if key[1] in al.SIDES
    }


def test_separate_periods_are_replayed_apart(spark):
    posts = [p | {"id": str(p["seq"])} for p in random_posts(random.Random(5), 900, 100, 0.0)]
    events = al.replay_events(spark.createDataFrame([tuple(p.values()) for p in posts], POSTS), None)
    parts = al.with_date_islands(events).where("side = 'Demand'").select(*al.PART_OF_BOOK).distinct().count()
    assert parts >= 100


def test_only_large_books_are_cut_into_islands(spark, monkeypatch):
    """Small books stay whole, and the replay gives the same either way."""
    large = [p | {"id": str(p["seq"])} for p in random_posts(random.Random(8), 600, 40, 0.0)]
    small = [p | {"market": 8, "seq": p["seq"] + 1000} for p in random_posts(random.Random(9), 60, 40, 0.0)]
    posts = spark.createDataFrame([tuple(p.values()) for p in large + small], POSTS)
    whole = sorted(map(str, al.replay(posts).collect()))
    monkeypatch.setattr(al, "LARGE_BOOK", 200)
    monkeypatch.setattr(al, "TASK_EVENTS", 100)
    events = al.replay_events(posts, None)
    parts = al.in_parts(events, al.book_sizes(events)).select(*al.PART_OF_BOOK).distinct().collect()
    assert sum(p.market == 8 for p in parts) == 2 and sum(p.market == 7 for p in parts) > 20
    tasks = al.replay(posts).rdd.glom().collect()
    assert len(tasks) > 5 and sorted(str(row) for rows in tasks for row in rows) == whole


def test_capacity_timeline_against_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        f = rng.randint(0, 60)
        t = f + rng.randint(-3, 20)  # some periods are inverted
        rows.append((rng.choice([7, 7, 7, 8]), rng.choice(["Supply", "Demand", "Other"]), f"e{i}", "v", f, t,
                     rng.randint(0, 30), "", None))
    rows.append((8, "Supply", "edge", "v", 10, 2**63 - 1, 5, "", None))  # open-ended period
    book = spark.createDataFrame(rows, "market bigint, type string, id string, vendor string, from_date bigint, "
                                       "to_date bigint, teu bigint, constraints string, last_seq bigint")
    got = {(r.market, r.side, r.date): (r.open_teu, r.open_entries) for r in al.capacity_timeline(book).collect()}
    for (m, side, d), (teu, n) in got.items():
        cover = [r for r in rows if r[0] == m and r[1] == side and r[4] <= d <= r[5]]
        assert (teu, n) == (sum(r[6] for r in cover), len(cover)), (m, side, d)
    dates = {(r[0], r[1], r[4]) for r in rows if r[1] != "Other" and r[4] <= r[5]}
    assert dates <= set(got)


def test_capacity_timeline_extreme_dates(spark):
    rows = [(1, "Supply", "a", "v", -(2**63), 5, 3, "", None), (1, "Supply", "b", "v", 0, 2**63 - 2, 4, "", None)]
    book = spark.createDataFrame(rows, "market bigint, type string, id string, vendor string, from_date bigint, "
                                       "to_date bigint, teu bigint, constraints string, last_seq bigint")
    got = sorted((r.date, r.open_teu, r.open_entries) for r in al.capacity_timeline(book).collect())
    assert got == [(-(2**63), 3, 1), (0, 7, 2), (6, 4, 1), (2**63 - 1, 0, 0)]


def test_a_book_searched_in_stretches_serves_first_fit(monkeypatch):
    monkeypatch.setattr(al.Book, "STRETCH", 2)
    draw = random.Random(5).randrange
    book, entries = al.Book(), {}
    for n in range(6000):
        start, teu = draw(50), draw(30)
        if n % 3:
            id_ = f"{draw(3000):04d}"
            entries[id_] = [teu, start, start + draw(12)]
            book.put(id_, (*entries[id_], n, 0))
            continue
        end = start + draw(8)
        fits = [i for i, (t, s, e) in entries.items() if t >= teu and s <= start and e >= end]
        taken = book.take(start, end, teu)
        assert (taken and taken[0]) == min(fits, default=None)
        if taken:
            entries[taken[0]][0] -= teu
            assert taken[1] == entries[taken[0]][0]
    assert len(book.rows) > 4 * al.Book.STRETCH
    assert [e[:2] for e in sorted(book.entries())] == [(i, entries[i][0]) for i in sorted(entries)]


@pytest.mark.parametrize("few_pairs", [0, ff.FEW_PAIRS])
@pytest.mark.parametrize("teu, days, step", [(30, 50, 400), (4, 2000, 3000), (300, 8, 50)])
def test_events_matched_together_give_what_one_by_one_gives(monkeypatch, teu, days, step, few_pairs):
    """Ids are posted again, some periods are inverted, and a book is carried from step to step."""
    monkeypatch.setattr(ff, "FEW_PAIRS", few_pairs)
    monkeypatch.setattr(al, "STEP_EVENTS", step)
    draw = random.Random(teu).randrange
    events, probes, entries = [], {}, {}
    for market in (None, 7, 8):
        book = al.Book()
        for n in range(5000):
            start = draw(days)
            end, asked = start + draw(12) - 2, draw(teu)
            kind = al.STORED if n < 300 else al.PROBE if draw(2) else al.POST
            id_ = None if kind == al.PROBE else f"é{draw(2500)}"
            version = None if kind == al.PROBE or n % 5 == 0 else n
            events.append({"market": market, "side": "Supply", "island": 3, "kind": kind, "seq": n, "id": id_,
                           "from_date": start, "to_date": end, "teu": asked, "version": version})
            if kind == al.PROBE:
                probes[market, n] = book.take(start, end, asked) or (None,) * 4
            else:
                book.put(id_, (asked, start, end, al.NO_VERSION if version is None else version, kind == al.STORED))
        entries |= {(market, e[0]): e[1:] for e in book.entries()}
    found = [r for b in al.replay_sorted(pa.Table.from_pylist(events).to_batches(max_chunksize=700)) for r in b.to_pylist()]
    assert len(found) == len(probes) + len(entries)
    plain = lambda r: (r["teu"], al.NO_VERSION if r["version"] is None else r["version"], r["from_book"])
    assert {(r["market"], r["seq"]): (r["id"], *plain(r)) for r in found if r["row_kind"] == "probe" and r["id"]} == {
        k: v for k, v in probes.items() if v[0]
    }
    assert {(r["market"], r["id"]): plain(r) for r in found if r["row_kind"] == "entry"} == entries
