"""The best placement against augmenting paths on small markets."""

from __future__ import annotations

import random
from collections import defaultdict

from boxline.operators import placement

ENTRY = "market bigint, type string, id string, from_date bigint, to_date bigint, teu bigint, last_seq bigint"


def most_served(supplies, demands):
    """Serve unit by unit; a unit may move to another supply to make room."""
    holders = defaultdict(list)

    def serve(demand, seen):
        for s, (start, end, teu) in enumerate(supplies):
            if s not in seen and start <= demand[0] and end >= demand[1]:
                seen.add(s)
                if len(holders[s]) < teu:
                    holders[s].append(demand)
                    return True
                for i, other in enumerate(holders[s]):
                    if serve(other, seen):
                        holders[s][i] = demand
                        return True
        return False

    return sum(serve((start, end), set()) for start, end, teu in demands for _ in range(teu))


def test_no_placement_serves_more(spark):
    rng = random.Random(5)
    rows = []
    for market in range(40):
        for i in range(rng.randint(1, 14)):
            start = rng.randint(0, 12)
            rows.append((market, rng.choice(["Supply", "Demand"]), f"e{i}", start, start + rng.randint(-2, 9), rng.randint(0, 4), None))
    # Served when last posted, so no longer open; and a type that is never searched.
    book = spark.createDataFrame([*rows, (1, "Supply", "served", 0, 50, 99, 7), (77, "supply", "other", 0, 50, 99, None)], ENTRY)
    allocations = spark.createDataFrame([(7, 1, "d", 0), (8, 1, None, None)], "seq bigint, market bigint, matched_id string, remaining_teu bigint")
    entries = placement.open_entries(book, allocations)
    placed = placement.best_placement(entries)

    entry = {row[:3]: row[3:6] for row in rows}
    used = defaultdict(int)
    for market, demand, supply, teu in placed.collect():
        d, s = (market, "Demand", demand), (market, "Supply", supply)
        assert teu > 0 and entry[s][0] <= entry[d][0] and entry[s][1] >= entry[d][1]
        used[d] += teu
        used[s] += teu
    assert all(teu <= entry[key][2] for key, teu in used.items())

    want = set()
    for market in range(40):
        supplies, demands = ([entry[key] for key in entry if key[:2] == (market, kind)] for kind in ("Supply", "Demand"))
        want.add((market, sum(d[2] for d in demands), sum(s[2] for s in supplies), most_served(supplies, demands)))
    assert {tuple(row) for row in placement.placed_capacity(entries, placed).collect()} == want


def test_supplies_in_blocks_serve_as_one_list_does(monkeypatch):
    monkeypatch.setattr(placement._Supplies, "WIDTH", 5)
    draw = random.Random(3).randrange
    supplies, plain, most = placement._Supplies(), [], 0
    for n in range(4000):
        end, teu = draw(60), 1 + draw(9)
        if draw(5) < 3:
            supplies.add([end, f"s{n}", teu])
            plain = sorted([*plain, [end, f"s{n}", teu]])
        else:
            want = []
            for supply in plain:
                if supply[0] >= end and teu:
                    taken = min(teu, supply[2])
                    want.append((supply[1], taken))
                    teu, supply[2] = teu - taken, supply[2] - taken
            plain = [supply for supply in plain if supply[2]]
            assert list(supplies.serve(end, sum(taken for _, taken in want) + teu)) == want
        most = max(most, len(supplies.blocks))
        assert max(map(len, supplies.blocks), default=0) <= 5
    assert most > 20 and [supply for block in supplies.blocks for supply in block] == plain
