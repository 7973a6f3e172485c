"""Feed routing, prefix carriers and schema enforcement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxline.operators import feed as fd
from boxline.sources.tables import FEED, SchemaMismatch, read_feed_table

T0 = dt.datetime(2026, 9, 1)


def feed_rows(spark, rows):
    data = [(0, i, "vendors", k, v, T0) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, FEED)


def test_route_first_matching_prefix(spark):
    # Feed records made up for the test, with keys in the spellings carriers publish.
    rows = [("maersk", "MSKU0000006"), ("maersk-line", "MSKU0000011"), ("maersk", "CMAU0000005"),
            ("Maersk", "MSKU0000027"), (" maersk", "MSKU0000027"), ("cmacgm", "CMAU0000005"), (None, "MSKU0000032")]
    out = fd.route_feed(feed_rows(spark, rows)).orderBy("feed_offset").collect()
    assert [(r.feed_offset, r.route) for r in out] == [(0, "maersk"), (1, "maersk"), (2, "maersk")]
    two = fd.route_feed(feed_rows(spark, rows), ("cm", "maersk")).orderBy("feed_offset").collect()
    assert [(r.feed_offset, r.route) for r in two] == [(0, "maersk"), (1, "maersk"), (2, "maersk"), (5, "cm")]


def test_distinct_records_drop_copies(spark):
    df = feed_rows(spark, [("maersk", "A"), ("cosco", "B")])
    doubled = df.unionByName(df.where(F.col("feed_offset") == 1))
    assert fd.distinct_records(doubled).count() == 2
    q = fd.feed_quality(doubled).collect()
    assert sum(r.records for r in q) == 2 and sum(r.copies for r in q) == 1


def test_prefix_carriers(spark):
    carriers = spark.createDataFrame(
        [("maersk", "MSKU", 0, "e/"), ("cosco", "CCLU", 0, "c/")], "carrier string, prefix string, prefix_pos int, endpoint string"
    )
    rows = [("maersk", "MSKU0000006"), ("cosco", "MSKU1"), (None, "CCLU"), ("cosco", "msku0000006"), ("x", None), ("y", "MSK")]
    got = {r.feed_offset: (r.prefix_carrier, r.key_agrees)
           for r in fd.feed_prefix_carriers(feed_rows(spark, rows), carriers).collect()}
    assert got == {0: ("maersk", True), 1: ("maersk", False), 2: ("cosco", False), 3: (None, False),
                   4: (None, False), 5: (None, False)}


def test_quarantine_reasons(spark):
    rows = [(None,), ("",), ("MSKU 0000006",), ("MSKU0000007",), ("MSKU0000006",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r.r for r in df.select(fd.quarantine_reason(F.col("v")).alias("r")).collect()]
    assert got == ["missing", "missing", "malformed", "bad_check_digit", None]


def test_schema_is_enforced(spark, tmp_path):
    bad = spark.createDataFrame([(0, "1", "vendors", "k", "v", T0)],
                                "feed_partition int, feed_offset string, topic string, key string, value string, published_at timestamp")
    path = str(tmp_path / "feed.parquet")
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_feed_table(spark, path)


def test_feed_lateness_against_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = []
    for part in range(3):
        t = T0
        for off in range(200 if part else 2000):  # partition 0 is a hot one
            t = t + dt.timedelta(seconds=rng.randint(1, 60))
            late = dt.timedelta(seconds=rng.choice([0] * 9 + [rng.randint(1, 7200)]))
            rows.append((part, off, "vendors", rng.choice(["maersk", "cosco", None]), "v", t - late))
    df = spark.createDataFrame(rows, FEED)
    got = {r.key: r for r in fd.feed_lateness(df).collect()}
    want = {}
    seen = {}
    for part, off, _, key, _, ts in sorted(rows, key=lambda r: (r[0], r[1])):
        w = want.setdefault(key, [0, []])
        w[0] += 1
        prior = seen.get(part)
        if prior is not None and prior > ts:
            w[1].append((prior - ts).total_seconds())
        seen[part] = ts if prior is None else max(prior, ts)
    assert set(got) == set(want)
    for key, (n, lates) in want.items():
        r = got[key]
        assert (r.records, r.late_records) == (n, len(lates))
        assert r.max_late_seconds == (max(lates) if lates else None)
