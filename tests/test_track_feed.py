"""Following feed records to their tracking documents, against a one-record-at-a-time model."""

from __future__ import annotations

import os
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from boxline.operators import tracking as tr
from boxline.sources import sinks
from boxline.sources.tables import read_feed_lookups, read_feed_table, read_tracking_responses
from boxline.streaming import tracking_stream
from boxline.util import table_path
from tests.rows import data_root

ROUTES = ("maersk", "cosco", "cmacgm")


def expected(feed, causes, responses, usable_ids):
    answers = defaultdict(list)
    by_id = {r.response_id: r for r in responses}
    for c in causes:
        if c.feed_partition is not None and c.response_id in by_id:
            answers[c.feed_partition, c.feed_offset].append((by_id[c.response_id], c.batch_id))
    rows, stored = {}, set()
    for f in feed:
        route = next((p for p in ROUTES if (f.key or "").startswith(p)), None)
        if route is None or f.topic != "vendors":
            continue
        own = answers[f.feed_partition, f.feed_offset]
        good = [a for a in own if a[0].response_id in usable_ids]
        if not own:
            end = ("pending", None, None, None)
        else:
            best, batch = max(good or own, key=lambda a: (a[0].fetched_at, a[0].response_id))
            outcome = "document" if good else "failed" if best.error is not None else "unusable"
            end = (outcome, best.response_id, batch, best.body if good else None)
            if good:
                stored.add((best.carrier, best.response_id))
        rows[f.feed_partition, f.feed_offset] = (route, f.value, len(own), *end)
    return rows, stored


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_track_feed_across_batches_copies_and_restart(spark, tmp_path, sf):
    root = data_root(sf)
    feed = read_feed_table(spark, table_path(root, "feed"))
    causes = read_feed_lookups(spark, table_path(root, "feed_lookups"))
    responses = read_tracking_responses(spark, table_path(root, "tracking_responses"))
    landing = tmp_path / "landing"
    os.makedirs(landing)
    half = feed.agg(F.percentile("feed_offset", 0.5)).first()[0]
    pieces = [feed.where(F.col("feed_offset") <= half), feed.where(F.col("feed_offset") > half), feed]
    output, target = str(tmp_path / "tracked"), str(tmp_path / "documents")
    for i, piece in enumerate(pieces):  # The last piece delivers every record again.
        piece.coalesce(1).write.parquet(str(tmp_path / f"piece{i}"))
        file = next(f for f in os.listdir(tmp_path / f"piece{i}") if f.endswith(".parquet"))
        shutil.copy(tmp_path / f"piece{i}" / file, landing / f"feed-{i}.parquet")
        tracking_stream.start_track_feed(
            spark, str(landing), causes, responses, output, target, str(tmp_path / "checkpoint"), trigger={"availableNow": True}
        ).awaitTermination()

    usable_ids = {r.response_id for r in tr.extract_documents(responses).select("response_id").collect()}
    rows, stored = expected(feed.collect(), causes.collect(), responses.collect(), usable_ids)
    got = tracking_stream.read_tracked(spark, output).collect()
    assert len(got) == len(rows) > 0
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == rows
    kept = [(r.carrier, r.response_id) for r in sinks.read_documents(spark, target).collect()]
    assert len(kept) == len(stored) > 0 and set(kept) == stored
