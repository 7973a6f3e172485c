"""Ledger jobs against the one-request-at-a-time model, on real tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from boxline.plans import ledger
from boxline.sources.books import read_book
from tests import ledger_model as lm
from tests.rows import data_root, normalised_rows

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    root = data_root(request.param)
    inv = lm.load(root, "invocations")
    ob = lm.load(root, "open_book")
    statuses = [lm.ingest(i) for i in inv]
    posts = [s for s in statuses if s["ingest_reason"] is None and s["reason"] is None]
    decoded = [lm.decode_book_row(r) for r in ob]
    stored = [d for d in decoded if d["key_ok"]]
    return {"root": root, "inv": inv, "statuses": statuses, "posts": posts, "decoded": decoded, "stored": stored}


def same(df, rows, cols=None):
    cols = cols or df.columns
    got = normalised_rows([r.asDict() for r in df.collect()], cols)
    want = normalised_rows(rows, cols)
    if got != want:
        a, b = Counter(got), Counter(want)
        raise AssertionError(
            f"{len(got)} vs {len(want)} rows; only in job: {list((a - b).elements())[:3]}; "
            f"only in model: {list((b - a).elements())[:3]}"
        )


def test_ingest_requests(spark, case):
    rows = []
    for s in case["statuses"]:
        acc = s["ingest_reason"] is None
        rows.append({
            "seq": s["seq"], "tx_id": s["tx_id"], "market": s["market"],
            **{k: (s[k] if acc and k != "id" else None) for k in ("type", "vendor", "from_date", "to_date", "teu", "constraints")},
            "id": ("" if s.get("posted_id_empty") else s["id"]) if acc else None,
            "reject_reason": s["ingest_reason"],
        })
    same(ledger.ingest_requests(spark, case["root"]), rows)


def test_key_requests(spark, case):
    rows = [
        {k: s[k] for k in ("seq", "market", "type", "id", "vendor", "from_date", "to_date", "teu", "constraints")}
        | {"reject_reason": s["reason"]}
        for s in case["statuses"] if s["ingest_reason"] is None
    ]
    same(ledger.key_requests(spark, case["root"]), rows)


def test_decode_book_and_export_round_trip(spark, case):
    same(ledger.decode_book(spark, case["root"]), case["decoded"])
    exported = {(r.market, r.type, r.id): r.json for r in ledger.export_requests(spark, case["root"]).collect()}
    for d in case["decoded"]:
        if d["key_ok"]:
            assert exported[(d["market"], d["type"], d["id"])] == d["state_value"]


def _pairs(case):
    by_side = defaultdict(list)
    for e in case["stored"]:
        by_side[(e["market"], e["type"])].append(e)
    out = {}
    for r in case["posts"]:
        out[r["seq"]] = [e for e in by_side[(r["market"], lm.side_of(r["type"]))] if lm.fits(e, r)]
    return out


def test_match_candidates_first_fit_counts(spark, case):
    pairs = _pairs(case)
    market = {r["seq"]: r["market"] for r in case["posts"]}
    teu = {r["seq"]: r["teu"] for r in case["posts"]}
    cand = [
        {"seq": s, "market": market[s], "candidate_id": e["id"], "candidate_teu": e["teu"]}
        for s, es in pairs.items() for e in es
    ]
    same(ledger.match_candidates(spark, case["root"]), cand)
    ff = []
    counts = []
    for s, es in pairs.items():
        best = min(es, key=lambda e: e["id"].encode("utf-8")) if es else None
        ff.append({"seq": s, "market": market[s], "matched_id": best and best["id"],
                   "remaining_teu": best and best["teu"] - teu[s]})
        counts.append({"seq": s, "market": market[s], "candidates": len(es),
                       "candidate_teu": sum(e["teu"] for e in es),
                       "max_teu": max((e["teu"] for e in es), default=None)})
    same(ledger.first_fit(spark, case["root"]), ff)
    same(ledger.candidate_counts(spark, case["root"]), counts)


def test_open_demand_fits(spark, case):
    rows = []
    for d in case["stored"]:
        if d["type"] != "Demand":
            continue
        es = [e for e in case["stored"] if e["market"] == d["market"] and e["type"] == "Supply" and lm.fits(e, d)]
        best = min(es, key=lambda e: e["id"].encode("utf-8")) if es else None
        rows.append({"market": d["market"], "id": d["id"], "teu": d["teu"],
                     "matched_id": best and best["id"], "remaining_teu": best and best["teu"] - d["teu"]})
    same(ledger.open_demand_fits(spark, case["root"]), rows)


def test_allocate_capacity_and_final_book(spark, case):
    rp = lm.replay(case["posts"], None)
    rows = [{"seq": r["seq"], "market": r["market"], "matched_id": rp.outcomes[r["seq"]][0],
             "remaining_teu": rp.outcomes[r["seq"]][1]} for r in case["posts"]]
    same(ledger.allocate_capacity(spark, case["root"]), rows)
    book = list(rp.book.values())
    assert all(e["teu"] >= 0 for e in book)
    same(ledger.final_book(spark, case["root"]), book,
         ["market", "type", "id", "vendor", "from_date", "to_date", "teu", "constraints", "last_seq"])


@pytest.fixture(scope="module")
def processed(case):
    return lm.replay(case["posts"], case["stored"])


BOOK_COLS = ["market", "type", "id", "vendor", "from_date", "to_date", "teu", "constraints", "last_seq"]


def test_post_requests(spark, case, processed):
    rows = []
    for s in case["statuses"]:
        ok = s["reason"] is None and s["ingest_reason"] is None
        m = processed.outcomes.get(s["seq"], (None, None, None)) if ok else (None, None, None)
        rows.append({"seq": s["seq"], "market": s["market"], "status": "ok" if ok else s["reason"],
                     "matched_id": m[0], "remaining_teu": m[1]})
    same(ledger.post_requests(spark, case["root"]), rows)
    same(ledger.book_as_of(spark, case["root"]), list(processed.book.values()), BOOK_COLS)


def test_post_requests_resumes_from_written_book(spark, case, tmp_path):
    seqs = sorted(s["seq"] for s in case["statuses"])
    cut = seqs[len(seqs) // 2]
    first_book = str(tmp_path / "first")
    second_book = str(tmp_path / "second")
    first = ledger.post_requests(spark, case["root"], book_target=first_book, upto_seq=cut).collect()
    second = ledger.post_requests(spark, case["root"], book_target=second_book, start_book=first_book, after_seq=cut).collect()
    whole = ledger.post_requests(spark, case["root"]).collect()
    assert sorted(first + second) == sorted(whole)
    resumed = read_book(spark, second_book)
    same(resumed, list(lm.replay(case["posts"], case["stored"]).book.values()), BOOK_COLS)


def test_book_as_of_midway(spark, case):
    seqs = sorted(s["seq"] for s in case["statuses"])
    cut = seqs[len(seqs) // 3]
    rp = lm.replay([p for p in case["posts"] if p["seq"] <= cut], case["stored"])
    same(ledger.book_as_of(spark, case["root"], cut), list(rp.book.values()), BOOK_COLS)
    below = lm.replay([], case["stored"])
    same(ledger.book_as_of(spark, case["root"], seqs[0] - 1), list(below.book.values()), BOOK_COLS)


def test_reports_after_processing(spark, case, processed):
    root = case["root"]
    posts = {p["seq"]: p for p in case["posts"]}
    before = {(e["market"], e["type"], e["id"]): e for e in case["stored"]}
    after = processed.book
    changes = []
    for k, e in after.items():
        b = before.get(k)
        if b is None:
            changes.append({"market": k[0], "type": k[1], "id": k[2], "change": "added", "old_teu": None, "new_teu": e["teu"]})
        elif any(b[f] != e[f] for f in ("vendor", "from_date", "to_date", "teu", "constraints")):
            changes.append({"market": k[0], "type": k[1], "id": k[2], "change": "updated", "old_teu": b["teu"], "new_teu": e["teu"]})
    same(ledger.book_changes(spark, root), changes)

    pairs = []
    unmatched = []
    for s, (mid, rem, mv) in processed.outcomes.items():
        p = posts[s]
        if mid is not None:
            pairs.append({"seq": s, "market": p["market"], "request_type": p["type"], "request_id": p["id"],
                          "request_vendor": p["vendor"], "request_teu": p["teu"], "matched_type": lm.side_of(p["type"]),
                          "matched_id": mid, "matched_vendor": mv, "remaining_teu": rem})
        elif p["type"] == "Demand":
            unmatched.append({k: p[k] for k in ("seq", "market", "id", "from_date", "to_date", "teu")})
    same(ledger.matched_pairs(spark, root), pairs)
    passed = {}
    for p in pairs:
        vendors = {"Demand": ("matched_vendor", "request_vendor"), "Supply": ("request_vendor", "matched_vendor")}.get(p["request_type"])
        if vendors:
            passed.setdefault((p["market"], *(p[v] for v in vendors)), []).append(p["request_teu"])
    same(ledger.vendor_settlement(spark, root),
         [{"market": k[0], "giver": k[1], "taker": k[2], "matches": len(v), "teu": sum(v)} for k, v in passed.items()])
    same(ledger.unmatched_demand(spark, root), unmatched)

    util = []
    for k, e in after.items():
        if k[1] != "Supply":
            continue
        n = sum(1 for s, (mid, _, _) in processed.outcomes.items()
                if mid == k[2] and posts[s]["market"] == k[0] and posts[s]["type"] == "Demand"
                and (e["last_seq"] is None or s > e["last_seq"]))
        util.append({"market": k[0], "id": k[2], "posted_teu": e["posted_teu"], "teu": e["teu"],
                     "drawn": e["posted_teu"] - e["teu"], "matches": n})
    same(ledger.supply_utilisation(spark, root), util)

    summary = {}
    for s in case["statuses"]:
        m = summary.setdefault(s["market"], Counter())
        m["invocations"] += 1
        ok = s["reason"] is None and s["ingest_reason"] is None
        m["ok" if ok else "rejected"] += 1
        if ok:
            mid = processed.outcomes[s["seq"]][0]
            if mid is not None:
                m["matches"] += 1
                m["matched_teu"] += posts[s["seq"]]["teu"]
            elif posts[s["seq"]]["type"] == "Demand":
                m["unmatched_demand"] += 1
    sizes = Counter(k[0] for k in after)
    rows = [{"market": mk, **{c: v.get(c, 0) for c in ("invocations", "ok", "rejected", "matches", "matched_teu", "unmatched_demand")},
             "book_entries": sizes.get(mk, 0)} for mk, v in summary.items()]
    same(ledger.market_summary(spark, root), rows)

    pos = {}
    for k, e in after.items():
        if k[1] not in ("Supply", "Demand"):
            continue
        row = pos.setdefault((k[0], e["vendor"]), {"market": k[0], "vendor": e["vendor"], "supply_entries": 0,
                                                    "supply_teu": 0, "demand_entries": 0, "demand_teu": 0})
        pre = "supply" if k[1] == "Supply" else "demand"
        row[f"{pre}_entries"] += 1
        row[f"{pre}_teu"] += e["teu"]
    same(ledger.vendor_positions(spark, root), list(pos.values()))

    led = [{"market": p["market"], "type": p["type"], "id": p["id"], "seq": p["seq"], "kind": "post",
            "delta": None, "teu_after": p["teu"]} for p in case["posts"]]
    led += [{"market": d[0], "type": d[1], "id": d[2], "seq": d[3], "kind": "draw", "delta": d[4], "teu_after": d[5]}
            for d in processed.draws]
    same(ledger.entry_ledger(spark, root), led)


def test_upsert_and_history_reports(spark, case):
    root = case["root"]
    book = {(e["market"], e["type"], e["id"]): dict(e, last_seq=None) for e in case["stored"]}
    for p in sorted(case["posts"], key=lambda p: p["seq"]):
        book[(p["market"], p["type"], p["id"])] = dict(p, last_seq=p["seq"])
    same(ledger.upsert_requests(spark, root), list(book.values()), BOOK_COLS)

    by_key = defaultdict(list)
    for p in case["posts"]:
        by_key[(p["market"], p["type"], p["id"])].append(p)
    stored_keys = {(e["market"], e["type"], e["id"]) for e in case["stored"]}
    hist = [{"market": k[0], "type": k[1], "id": k[2], "posts": len(v), "first_seq": min(p["seq"] for p in v),
             "last_seq": max(p["seq"] for p in v), "distinct_teu": len({p["teu"] for p in v}),
             "in_open_book": k in stored_keys} for k, v in by_key.items() if len(v) >= 2]
    same(ledger.repost_history(spark, root), hist)

    anomalies = []
    for p in case["posts"]:
        f = {"inverted": p["from_date"] > p["to_date"], "zero_teu": p["teu"] == 0,
             "unsearched_type": p["type"] not in ("Demand", "Supply"), "empty_id": p["posted_id_empty"],
             "blank_vendor": p["vendor"].strip(" \t\n\r\f\v") == ""}
        if any(f.values()):
            anomalies.append({"seq": p["seq"], "market": p["market"], "type": p["type"], "id": p["id"], **f})
    same(ledger.request_anomalies(spark, root), anomalies)

    rej = defaultdict(list)
    for s in case["statuses"]:
        if s["reason"] is not None:
            rej[(s["submitter"], s["reason"])].append(s)
    rows = [{"submitter": k[0], "reject_reason": k[1], "invocations": len(v), "markets": len({s["market"] for s in v}),
             "first_seq": min(s["seq"] for s in v), "last_seq": max(s["seq"] for s in v)} for k, v in rej.items()]
    same(ledger.reject_report(spark, root), rows)


def test_book_reports(spark, case):
    root = case["root"]
    groups = defaultdict(list)
    for d in case["decoded"]:
        groups[(d["market"], d["type"])].append(d)
    rows = []
    for (m, t), es in groups.items():
        vals = [e for e in es if e["teu"] is not None]
        rows.append({"market": m, "type": t, "entries": len(es), "total_teu": sum(e["teu"] for e in vals) if vals else None,
                     "zero_teu": sum(1 for e in vals if e["teu"] == 0),
                     "inverted": sum(1 for e in vals if e["from_date"] > e["to_date"]),
                     "min_from": min((e["from_date"] for e in vals), default=None),
                     "max_to": max((e["to_date"] for e in vals), default=None)})
    same(ledger.book_side_totals(spark, root), rows)
    side = [d for d in case["decoded"] if d["type"] == "Supply"]
    same(ledger.scan_book_side(spark, root), side)


def test_resent_payloads(spark, case):
    seen = defaultdict(list)
    rows = []
    for i in sorted(case["inv"], key=lambda i: i["seq"]):
        if i["fn"] != "PostRequest" or i["args"] is None or len(i["args"]) != 1 or i["args"][0] is None:
            continue
        k = (i["market"], i["args"][0])
        if seen[k]:
            rows.append({"seq": i["seq"], "market": i["market"], "original_seq": seen[k][0], "copies_before": len(seen[k])})
        seen[k].append(i["seq"])
    same(ledger.resent_payloads(spark, case["root"]), rows)


def test_approx_teu_quantiles(spark, case):
    groups = defaultdict(list)
    for p in case["posts"]:
        if p["type"] in ("Demand", "Supply"):
            groups[(p["market"], p["type"])].append(p["teu"])
    got = {(r.market, r.side): r for r in ledger.approx_teu_quantiles(spark, case["root"]).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        r = got[k]
        assert r.requests == n
        for q, v in ((0.5, r.median_teu), (0.9, r.p90_teu)):
            exact = math.ceil(q * n)
            tol = 0.01 * n
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(rk - exact) <= tol for rk in ranks), (k, q, v)
