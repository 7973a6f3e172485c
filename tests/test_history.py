"""Container history, number recovery and second matches, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from boxline.operators import feed as fd
from boxline.operators import tracking as tr
from boxline.plans import ledger, tracking
from boxline.sources.tables import FEED, SchemaMismatch, read_feed_table
from tests.rows import data_root

DAY = dt.datetime(2026, 9, 1)


def test_events_of_all_carriers(spark):
    event = {"time": 100, "eventType": "LOAD", "location": "A"}
    bodies = [
        ("maersk", {"events": [event, {**event, "time": "100"}, {**event, "location": None}, {"time": 1}, 7]}),
        ("maersk", {"events": [{"location": "A", "eventType": "LOAD", "time": 100}, {**event, "time": -1}]}),
        ("maersk", {"events": {}}),
        ("cosco", {"data": {"content": {"containers": [{"history": [event]}, {}, {"history": [{**event, "time": 5}]}]}}}),
        ("cmacgm", {"coscoCntrRecordList": [{"time": 3, "status": "GATE", "place": "B"}, event]}),
    ]
    rows = [(c, "X", i, DAY + dt.timedelta(days=-i), json.dumps(b)) for i, (c, b) in enumerate(bodies)] + [("maersk", "X", 9, DAY, "no JSON")]
    docs = spark.createDataFrame(rows, "carrier string, container_number string, response_id long, fetched_at timestamp, document string")
    found = {(r.carrier, int(r.event_time.timestamp()), r.event_type, r.location): (r.reports, r.first_fetched_at) for r in tr.container_events(docs).collect()}
    assert found == {
        ("maersk", 100, "LOAD", "A"): (2, DAY - dt.timedelta(days=1)),
        ("cosco", 100, "LOAD", "A"): (1, DAY - dt.timedelta(days=3)),
        ("cosco", 5, "LOAD", "A"): (1, DAY - dt.timedelta(days=3)),
        ("cmacgm", 3, "GATE", "B"): (1, DAY - dt.timedelta(days=4)),
    }


@pytest.mark.parametrize("tail, events", [("", 1), (" ", 1), ("<html>", 0), ("{}", 0)])
@pytest.mark.parametrize("extra", ["", '"x":1,"x":[{"y":1,"y":2}],'])
def test_events_of_documents_that_repeat_members_or_go_on(spark, extra, tail, events):
    event = '{"time":1,"time":2,"eventType":"LOAD","location":"A","status":"LOAD","place":"A"}' if extra else (
        '{"time":2,"eventType":"LOAD","location":"A","status":"LOAD","place":"A"}')
    lists = {"maersk": '"events":[7,%s,null]', "cosco": '"data":{"content":{"containers":[{},3,{"history":[%s]}]}}', "cmacgm": '"coscoCntrRecordList":[%s]'}
    rows = [(c, "X", 1, DAY, "{" + extra + text % event + "}" + tail) for c, text in lists.items()]
    docs = spark.createDataFrame(rows, "carrier string, container_number string, response_id long, fetched_at timestamp, document string")
    found = [(r.carrier, int(r.event_time.timestamp()), r.event_type, r.location) for r in tr.container_events(docs).collect()]
    assert sorted(found) == [(c, 2, "LOAD", "A") for c in sorted(lists)] * events


def test_stays_are_runs_at_one_location(spark):
    at = lambda h: DAY + dt.timedelta(hours=h)
    rows = [("c", "X", at(h), "e", place) for h, place in [(1, "A"), (2, "A"), (3, "B"), (4, "A"), (4, "B")]]
    events = spark.createDataFrame(rows, "carrier string, container_number string, event_time timestamp, event_type string, location string")
    stays = [tuple(r)[2:] for r in tr.container_stays(events).orderBy("stay").collect()]
    assert stays == [(1, "A", at(1), at(3), 2), (2, "B", at(3), at(4), 1), (3, "A", at(4), at(4), 1), (4, "B", at(4), None, 1)]


def seconds(start, end):
    return (end - start) // dt.timedelta(seconds=1)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_moves_and_idle_containers_follow_from_stays(spark, sf):
    root = data_root(sf)
    events = sorted(tracking.container_events(spark, root).collect(), key=lambda e: (e.carrier, e.container_number, e.event_time, e.location, e.event_type))
    stays, moves = {}, {}
    for e in events:
        own = stays.setdefault((e.carrier, e.container_number), [])
        if own and own[-1][0] == e.location:
            own[-1][2] = e.event_time
            continue
        if own:
            moves.setdefault((own[-1][0], e.location), []).append(((e.carrier, e.container_number), seconds(own[-1][2], e.event_time)))
        own.append([e.location, e.event_time, e.event_time])
    took = {key: sorted(t for _, t in own) for key, own in moves.items()}
    want = {k: (len(t), len({c for c, _ in moves[k]}), t[0], (t[(len(t) - 1) // 2] + t[len(t) // 2]) / 2) for k, t in took.items()}
    assert {(r.from_location, r.to_location): tuple(r)[2:] for r in tracking.transit_times(spark, root).collect()} == want

    seen = {}
    for r in tr.reported_events(tracking.tr.extract_documents(tracking._responses(spark, root))).select("carrier", "container_number", "fetched_at").distinct().collect():
        seen[r[:2]] = max(seen.get(r[:2], r.fetched_at), r.fetched_at)
    ended = {}
    for own in stays.values():
        for stay, after in zip(own, own[1:]):
            ended.setdefault(stay[0], []).append(seconds(stay[1], after[1]))
    want = set()
    for box, own in stays.items():
        place, since, _ = own[-1]
        idle, others = seconds(since, seen[box]), ended.get(place, [])
        shorter = sum(length < idle for length in others)
        if seen[box] >= since and 2 * shorter > len(others):
            want.add((*box, place, since, seen[box], idle, len(others), shorter))
    found = [tuple(r) for r in tracking.idle_containers(spark, root).collect()]
    assert len(found) == len(want) > 0 and set(found) == want


def test_recovered_numbers(spark):
    carriers = spark.createDataFrame([("maersk", "MSKU", 0, "u")], "carrier string, prefix string, prefix_pos int, endpoint string")
    wide = "".join(chr(ord(c) + 0xFEE0) for c in "msku0000006")
    values = {"MSKU 000000-6": "MSKU0000006", wide: "MSKU0000006", "xMSKU0000006, msku0000006": "MSKU0000006", "MSKU0000006MSKU0000011": None,
              "MSKU000000": None, "MSKU0000007": None, "ABCU0000006/": None, None: None, "MSKU0000006": "good"}
    rows = [(0, i, "k", v) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "feed_partition int, feed_offset long, key string, value string")
    found = {r.value: r.container_number for r in fd.recover_containers(records, carriers).collect()}
    assert found == {v: n for v, n in values.items() if n != "good"}


@pytest.mark.parametrize("change", ["value text", "key2 string", None])
def test_every_file_must_have_the_declared_columns(spark, tmp_path, change):
    path = str(tmp_path / "feed.parquet")
    good = spark.createDataFrame([], FEED)
    good.write.parquet(path)
    bad = {"value text": good.withColumn("value", good["feed_offset"]), "key2 string": good.withColumnRenamed("key", "key2"), None: good.drop("key")}
    bad[change].coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_feed_table(spark, path)


def test_ledger_reports_agree_with_the_summary(spark):
    root = data_root("sf0.001")
    run = ledger.ledger_run(spark, root)
    weeks = run.book_turnover(ledger._invocations(spark, root)).toPandas()
    summary = run.market_summary().toPandas().set_index("market")
    sums = weeks.groupby("market")[["posts", "matches", "drawn_teu"]].sum()
    expected = summary.loc[summary["ok"] > 0, ["ok", "matches", "matched_teu"]]
    assert sums.sort_index().values.tolist() == expected.sort_index().values.tolist()
    assert all(w.weekday() == 0 for w in weeks["week"]) and (weeks["reposts"] <= weeks["posts"]).all()

    pairs = run.matched_pairs().toPandas()
    posts = run.posts.select("seq", "market", "type", "id", "teu").orderBy("seq").collect()
    matched = set(pairs["seq"])
    draws = {r.seq: (r.matched_type, r.matched_id) for r in pairs.itertuples()}
    expected, current = {}, {}
    for p in posts:
        if p.type == "Supply" and p.teu > 0 and p.seq in draws:
            demand = current.get((p.market, *draws[p.seq]))
            if demand in matched:
                n, teu, first = expected.get(demand, (0, 0, p.seq))
                expected[demand] = (n + 1, teu + p.teu, first)
        if p.type == "Demand":
            current[(p.market, "Demand", p.id)] = p.seq
    found = {r.seq: (r.later_supplies, r.excess_teu, r.first_later_seq) for r in run.double_served_demand().collect()}
    assert found == expected


def with_check_digit(stem):
    values = ["0123456789A?BCDEFGHIJK?LMNOPQRSTU?VWXYZ".index(c) << i for i, c in enumerate(stem)]
    return f"{stem}{sum(values) % 11 % 10}"


def test_fleet_ranges_and_numbers_left_to_try(spark):
    number = lambda serial, prefix="MSKU": with_check_digit(f"{prefix}{serial:06d}")
    found = [number(s) for s in (0, 3, 13, 24, 999_999)] + [number(4, "MAEU"), number(3), "MSKU0000010", "msku0000050"]
    events = spark.createDataFrame([("maersk", n) for n in found] + [("cosco", number(5))], "carrier string, container_number string")
    # A failed call and another carrier's lookup leave a number untried.
    calls = [("maersk", number(1), None), ("maersk", number(1), None), ("maersk", number(2), "timeout"), ("cosco", number(4), None), ("maersk", number(20), None)]
    responses = spark.createDataFrame(calls, "carrier string, container_number string, error string")
    ranges = tr.fleet_ranges(events, gap=10)
    untried = tr.untried_numbers(ranges, responses)
    left = [("maersk", number(s)) for s in (2, *range(4, 13))]
    assert sorted((r.carrier, r.container_number) for r in untried.collect()) == sorted(left)
    assert sorted(map(tuple, tr.fleet_range_report(ranges, untried).collect())) == [
        ("cosco", "MSKU", 5, 5, 1, 0), ("maersk", "MAEU", 4, 4, 1, 0), ("maersk", "MSKU", 0, 13, 3, 10),
        ("maersk", "MSKU", 24, 24, 1, 0), ("maersk", "MSKU", 999_999, 999_999, 1, 0),
    ]
