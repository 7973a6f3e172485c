"""A plain-Python, one-request-at-a-time model of the ledger, for tests.

It follows the rules directly (no partitioning, no vectorisation): each
market keeps a dict book, every request is saved then matched by scanning
the searched side in id order.  The Spark jobs must agree with it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import duckdb

from boxline.functions.payload import decode_request

FORBIDDEN = ("\u0000", "\U0010ffff")


def load(root: str, table: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(root, table + '.parquet')}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def ingest(inv: dict) -> dict:
    """Status and typed fields of one invocation."""
    out = {"seq": inv["seq"], "tx_id": inv["tx_id"], "market": inv["market"], "submitter": inv["submitter"]}
    args = inv["args"]
    fields = None
    if inv["fn"] != "PostRequest":
        reason = "unknown_method"
    elif args is None or len(args) != 1:
        reason = "wrong_argument_count"
    else:
        fields = decode_request(args[0])
        reason = None if fields is not None else "malformed_payload"
    out["ingest_reason"] = reason
    if fields is not None:
        id_, type_, vendor, frm, to, teu, cons = fields
        out.update(id=id_, type=type_, vendor=vendor, from_date=frm, to_date=to, teu=teu, constraints=cons)
        out["posted_id_empty"] = id_ == ""
        if id_ == "":
            out["id"] = inv["tx_id"]
        bad = any(ch in out["type"] or ch in out["id"] for ch in FORBIDDEN)
        out["reason"] = "invalid_key" if bad else None
    else:
        out["reason"] = reason
    return out


def decode_book_row(row: dict) -> dict:
    fields = decode_request(row["state_value"])
    out = {"market": row["market"], "block_num": row["block_num"], "state_value": row["state_value"]}
    if fields is None:
        out.update(type=None, id=None, vendor=None, from_date=None, to_date=None, teu=None, constraints=None, key_ok=False)
        return out
    id_, type_, vendor, frm, to, teu, cons = fields
    out.update(id=id_, type=type_, vendor=vendor, from_date=frm, to_date=to, teu=teu, constraints=cons)
    out["key_ok"] = row["state_key"] == "\u0000" + type_ + "\u0000" + id_ + "\u0000"
    return out


def side_of(type_: str) -> str:
    return "Supply" if type_ == "Demand" else "Demand"


def fits(e: dict, r: dict) -> bool:
    return e["teu"] >= r["teu"] and e["from_date"] <= r["from_date"] and e["to_date"] >= r["to_date"]


@dataclass
class Replay:
    outcomes: dict = field(default_factory=dict)  # seq -> (matched_id, remaining, matched_vendor)
    book: dict = field(default_factory=dict)  # (market, type, id) -> entry dict
    draws: list = field(default_factory=list)  # (market, type, id, seq, delta, teu_after)


def replay(posts: list[dict], initial: list[dict] | None) -> Replay:
    rp = Replay()
    for e in initial or []:
        rp.book[(e["market"], e["type"], e["id"])] = dict(e, last_seq=None, posted_teu=e["teu"])
    by_side: dict = {}
    for k, e in rp.book.items():
        by_side.setdefault((k[0], k[1]), set()).add(k[2])
    for r in sorted(posts, key=lambda p: p["seq"]):
        key = (r["market"], r["type"], r["id"])
        rp.book[key] = {
            "market": r["market"], "type": r["type"], "id": r["id"], "vendor": r["vendor"],
            "from_date": r["from_date"], "to_date": r["to_date"], "teu": r["teu"],
            "constraints": r["constraints"], "last_seq": r["seq"], "posted_teu": r["teu"],
        }
        by_side.setdefault((r["market"], r["type"]), set()).add(r["id"])
        side = side_of(r["type"])
        hit = None
        for cid in sorted(by_side.get((r["market"], side), ())):
            e = rp.book[(r["market"], side, cid)]
            if fits(e, r):
                hit = e
                break
        if hit is None:
            rp.outcomes[r["seq"]] = (None, None, None)
        else:
            hit["teu"] -= r["teu"]
            rp.outcomes[r["seq"]] = (hit["id"], hit["teu"], hit["vendor"])
            rp.draws.append((r["market"], side, hit["id"], r["seq"], -r["teu"], hit["teu"]))
    return rp
