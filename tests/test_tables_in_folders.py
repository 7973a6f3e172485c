"""Streams read a table that is a folder of files as they read a single file."""

from __future__ import annotations

from datetime import datetime

import pytest

from boxline.sources.tables import CARRIERS, FEED, FEED_LOOKUPS, INVOCATIONS, OPEN_BOOK, TRACKING_RESPONSES
from boxline.streaming import answer_stream, feed_stream, ledger_stream, tracking_stream

AT = datetime(2026, 9, 1, 12)
# All rows are made up for the test.
TABLES = {
    "carriers": (CARRIERS, [("maersk", "MSKU", 0, "http://x/")]),
    "feed": (FEED, [(0, 1, "vendors", "maersk", "MSKU1234565", AT), (0, 2, "vendors", "maersk", "MSKU", AT)]),
    "feed_lookups": (FEED_LOOKUPS, [(5, 0, 1, 9), (6, None, None, None)]),
    "tracking_responses": (TRACKING_RESPONSES, [(n, "maersk", "MSKU1234565", "http://x/", 200, "{}", None, 3, AT) for n in (5, 6)]),
    "open_book": (OPEN_BOOK, []),
    "invocations": (INVOCATIONS, [(n, f"t{n}", 7, "Query", [], "someone", AT) for n in (1, 2)]),
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_answer_waits(spark, root):
    assert rows(answer_stream.answer_waits(spark, root)) == [(0, 1, "maersk", AT, AT, 1), (0, 2, "maersk", AT, None, 0)]


def test_post_requests_stream(spark, root):
    assert rows(ledger_stream.post_requests_stream(spark, root).select("seq", "status")) == [(1, "unknown_method"), (2, "unknown_method")]


def test_consume_feed(spark, root, tmp_path):
    found = rows(feed_stream.consume_feed(spark, root))
    assert found == [(0, 1, "maersk", "MSKU1234565", "maersk", "http://x/MSKU1234565", True), (0, 2, "maersk", "MSKU", "maersk", "http://x/MSKU", False)]
    # A start at the latest position skips what the folder holds, and may precede the first record.
    for source, name in ((root, "a"), (str(tmp_path), "b")):
        args = (spark, source, f"{root}/carriers.parquet", f"{tmp_path}/routed-{name}", f"{tmp_path}/checkpoint-{name}")
        feed_stream.start_consume_feed(*args, trigger={"availableNow": True}).awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/routed-a").isEmpty()


def test_extract_documents_stream(spark, root):
    found = tracking_stream.extract_documents_stream(spark, root)
    assert rows(found.select("carrier", "response_id", "document")) == [("maersk", 5, "{}"), ("maersk", 6, "{}")]


def test_track_feed(spark, root):
    found = tracking_stream.track_feed(spark, root)
    assert rows(found.select("feed_offset", "outcome", "response_id", "document")) == [(1, "document", 5, "{}"), (2, "pending", None, None)]


def test_validate_feed_stream(spark, root):
    found = feed_stream.validate_feed_stream(spark, root)
    assert rows(found.select("feed_offset", "reason")) == [(1, None), (2, "malformed")]
