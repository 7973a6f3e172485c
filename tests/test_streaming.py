"""Streaming jobs equal their batch jobs for any split, and survive restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from boxline.operators import feed as fd
from boxline.operators import tracking as tr
from boxline.plans import ledger
from boxline.sources.tables import (
    FEED, INVOCATIONS, TRACKING_RESPONSES, read_feed_table, read_invocations, read_tracking_responses,
)
from boxline.sources import sinks
from boxline.streaming import feed_stream, ledger_stream, tracking_stream
from boxline.util import table_path
from tests.rows import data_root, normalised_rows

SF = "sf0.01"


def land_in_pieces(spark, df, folder, name, pieces, order):
    """Write ``df`` as ``pieces`` files named in ``order``, one file per piece."""
    os.makedirs(folder, exist_ok=True)
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // pieces + 1
    paths = []
    for i in range(pieces):
        part = df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        tmp = os.path.join(folder, f"_tmp{i}")
        part.coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"{name}-{i:03d}.parquet")
        os.rename(os.path.join(tmp, src), target)
        paths.append(target)
    return paths


def rows_of(df, cols=None):
    cols = cols or df.columns
    return normalised_rows([r.asDict() for r in df.collect()], cols)


@pytest.mark.parametrize("sf", [SF, "odd"])
def test_post_requests_stream_equals_batch_across_batches_and_restart(spark, tmp_path, sf):
    root = data_root(sf)
    inv = read_invocations(spark, table_path(root, "invocations"))
    landing = str(tmp_path / "landing")
    land_in_pieces(spark, inv, str(tmp_path / "staging"), "invocations", 4, "seq")
    staged = sorted(os.listdir(tmp_path / "staging"))
    staged = [f for f in staged if f.startswith("invocations-")]
    os.makedirs(landing)
    base = str(tmp_path / "run")
    args = (spark, landing, table_path(root, "open_book"), f"{base}/outcomes", f"{base}/ck")
    # First start: two files, one per micro-batch, then stop.
    for f in staged[:2]:
        os.rename(tmp_path / "staging" / f, os.path.join(landing, f))
    ledger_stream.start_post_requests(*args, {"availableNow": True}, max_files_per_trigger=1).awaitTermination()
    # Restart on the same checkpoint after more files land.
    for f in staged[2:]:
        os.rename(tmp_path / "staging" / f, os.path.join(landing, f))
    ledger_stream.start_post_requests(*args, {"availableNow": True}, max_files_per_trigger=1).awaitTermination()

    streamed = ledger_stream.read_outcomes(spark, f"{base}/outcomes")
    assert rows_of(streamed) == rows_of(ledger.post_requests(spark, root))
    book = ledger_stream.latest_book(spark, f"{base}/ck")
    assert rows_of(book) == rows_of(ledger.book_as_of(spark, root))


def test_post_requests_stream_fails_on_seq_regression(spark, tmp_path):
    root = data_root(SF)
    inv = read_invocations(spark, table_path(root, "invocations"))
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    base = str(tmp_path / "run")
    args = (spark, landing, table_path(root, "open_book"), f"{base}/outcomes", f"{base}/ck")
    inv.where(F.col("seq") > 5000).coalesce(1).write.parquet(str(tmp_path / "a"))
    inv.where(F.col("seq") <= 5000).coalesce(1).write.parquet(str(tmp_path / "b"))
    for name, src in (("invocations-1.parquet", "a"), ("invocations-2.parquet", "b")):
        f = [x for x in os.listdir(tmp_path / src) if x.endswith(".parquet")][0]
        os.rename(tmp_path / src / f, os.path.join(landing, name))
    q = ledger_stream.start_post_requests(*args, {"availableNow": True}, max_files_per_trigger=1)
    with pytest.raises(Exception) as err:
        q.awaitTermination()
    assert "seq" in str(err.value)


def test_a_batch_touches_only_its_own_markets(spark, tmp_path):
    root = data_root(SF)
    inv = read_invocations(spark, table_path(root, "invocations"))
    landing, base = tmp_path / "landing", str(tmp_path / "run")
    os.makedirs(landing)
    half = inv.agg(F.max("seq")).first()[0] // 2
    args = (spark, str(landing), table_path(root, "open_book"), f"{base}/outcomes", f"{base}/ck", {"availableNow": True})
    books = []
    for name, part in (("a", inv.where(F.col("seq") <= half)), ("b", inv.where((F.col("seq") > half) & (F.col("market") == 7)))):
        part.coalesce(1).write.parquet(str(tmp_path / name))
        file = next(f for f in os.listdir(tmp_path / name) if f.endswith(".parquet"))
        os.rename(tmp_path / name / file, landing / f"invocations-{name}.parquet")
        query = ledger_stream.start_post_requests(*args)
        query.awaitTermination()
        books.append(rows_of(ledger_stream.latest_book(spark, f"{base}/ck").where("market <> 7")))
    assert [p.stateOperators[0].numRowsUpdated for p in query.recentProgress if p.numInputRows] == [2]
    assert books[0] == books[1]


@pytest.mark.parametrize("sf", [SF, "odd"])
def test_feed_streams_match_batch_and_drop_late_copies(spark, tmp_path, sf):
    root = data_root(sf)
    feed = read_feed_table(spark, table_path(root, "feed"))
    landing = str(tmp_path / "landing")
    land_in_pieces(spark, feed, landing, "feed", 3, "feed_offset")
    # Land every record again in a later file: all of them are copies now.
    feed.coalesce(1).write.parquet(str(tmp_path / "again"))
    f = [x for x in os.listdir(tmp_path / "again") if x.endswith(".parquet")][0]
    os.rename(tmp_path / "again" / f, os.path.join(landing, "feed-999.parquet"))
    import shutil

    shutil.copy(table_path(root, "carriers"), os.path.join(landing, "carriers.parquet"))
    base = str(tmp_path / "run")
    feed_stream.start_validate_feed(spark, landing, f"{base}/clean", f"{base}/quarantine", f"{base}/ck1",
                                    {"availableNow": True}, max_files_per_trigger=1).awaitTermination()
    schema = "feed_partition int, feed_offset bigint, key string, value string"
    clean = spark.read.schema(schema).parquet(f"{base}/clean").select(*feed_stream.FEED_OUT)
    bad = spark.read.schema(schema + ", reason string").parquet(f"{base}/quarantine").select(*feed_stream.FEED_OUT, "reason")
    batch = fd.distinct_records(feed).select(*feed_stream.FEED_OUT, fd.quarantine_reason(F.col("value")).alias("reason"))
    streamed = clean.withColumn("reason", F.lit(None).cast("string")).unionByName(bad)
    assert rows_of(streamed) == rows_of(batch)

    feed_stream.start_consume_feed(spark, landing, os.path.join(landing, "carriers.parquet"), f"{base}/routed",
                                   f"{base}/ck2", starting="earliest", trigger={"availableNow": True},
                                   max_files_per_trigger=2).awaitTermination()
    routed = spark.read.parquet(f"{base}/routed").select(*feed_stream.FEED_OUT, "route", "url", "is_valid")
    want = feed_stream.consume_feed(spark, root)
    assert rows_of(routed) == rows_of(want)
    assert routed.count() == fd.route_feed(fd.distinct_records(feed)).count()


@pytest.mark.parametrize("sf", [SF, "odd"])
def test_extract_documents_stream_skips_copies_across_restart(spark, tmp_path, sf):
    root = data_root(sf)
    resp = read_tracking_responses(spark, table_path(root, "tracking_responses"))
    landing = str(tmp_path / "landing")
    staging = str(tmp_path / "staging")
    land_in_pieces(spark, resp, staging, "tracking_responses", 3, "response_id")
    os.makedirs(landing)
    files = sorted(f for f in os.listdir(staging) if f.startswith("tracking_responses-"))
    base = str(tmp_path / "run")
    os.rename(os.path.join(staging, files[0]), os.path.join(landing, files[0]))
    tracking_stream.start_extract_documents(spark, landing, f"{base}/docs", f"{base}/ck", {"availableNow": True}).awaitTermination()
    for f in files[1:]:
        os.rename(os.path.join(staging, f), os.path.join(landing, f))
    # The first piece lands a second time after the restart: every row is a copy.
    resp.where(F.col("response_id") <= 100).coalesce(1).write.parquet(str(tmp_path / "copy"))
    f = [x for x in os.listdir(tmp_path / "copy") if x.endswith(".parquet")][0]
    os.rename(tmp_path / "copy" / f, os.path.join(landing, "tracking_responses-999.parquet"))
    tracking_stream.start_extract_documents(spark, landing, f"{base}/docs", f"{base}/ck", {"availableNow": True},
                                            max_files_per_trigger=1).awaitTermination()
    got = sinks.read_documents(spark, f"{base}/docs")
    assert rows_of(got) == rows_of(tr.extract_documents(resp))


def test_a_start_at_the_latest_position_skips_what_is_there(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "run")
    carriers = spark.createDataFrame([("maersk", "MSKU", 0, "http://x/")], "carrier string, prefix string, prefix_pos int, endpoint string")
    carriers.write.parquet(str(tmp_path / "carriers.parquet"))

    def land(*positions):
        rows = [(p, o, "vendors", "maersk", f"MSKU{o}", None) for p, o in positions]
        spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(str(tmp_path / "new"))
        os.makedirs(landing, exist_ok=True)
        written = next(f for f in os.listdir(tmp_path / "new") if f.endswith(".parquet"))
        os.rename(tmp_path / "new" / written, os.path.join(landing, f"feed-{len(os.listdir(landing))}.parquet"))
        os.rename(tmp_path / "new", tmp_path / f"landed-{len(os.listdir(landing))}")

    def consumed():
        args = (spark, landing, str(tmp_path / "carriers.parquet"), f"{base}/routed", f"{base}/checkpoint")
        feed_stream.start_consume_feed(*args, trigger={"availableNow": True}).awaitTermination()
        schema = "feed_partition int, feed_offset bigint"
        return sorted(map(tuple, spark.read.schema(schema).parquet(f"{base}/routed").select("feed_partition", "feed_offset").collect()))

    land((0, 1), (0, 2), (1, 7))
    assert consumed() == []
    # The second file repeats a skipped record; partition 2 is new.
    land((0, 2), (0, 3), (2, 0))
    assert consumed() == [(0, 3), (2, 0)]
    land((1, 8), (0, 3))
    assert consumed() == [(0, 3), (1, 8), (2, 0)]
