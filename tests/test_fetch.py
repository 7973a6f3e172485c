"""Tracking lookups through an injected transport (no network)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from boxline.operators.tracking import fetch_tracking
from boxline.plans import tracking
from boxline.sources.sinks import read_documents
from tests.rows import data_root


def fake_transport(url: str, timeout: float) -> tuple[int, str]:
    # Made-up carrier answers for the test: a failure, a 404 and documents.
    number = url.rsplit("/", 1)[-1][-11:]
    if number.endswith("3"):
        raise TimeoutError("read timed out")
    if number.endswith("5"):
        return 404, ""
    return 200, '{"containerNumber": "%s", "events": []}' % number


def test_fetch_keeps_failures_as_rows(spark):
    targets = spark.createDataFrame(
        [("maersk", f"MSKU000000{i}", f"https://t.example/{'MSKU000000%d' % i}") for i in range(10)],
        "carrier string, container_number string, url string",
    )
    out = fetch_tracking(targets, fake_transport, tasks=3, pause_ms=(0, 0)).collect()
    assert sorted(r.container_number for r in out) == sorted(f"MSKU000000{i}" for i in range(10))
    failed = [r for r in out if r.error is not None]
    assert [r.container_number for r in failed] == ["MSKU0000003"] and failed[0].status is None
    assert {r.status for r in out if r.container_number == "MSKU0000005"} == {404}


def test_track_carrier_looks_each_number_up_once(spark, tmp_path):
    root = data_root("sf0.001")
    docs = tracking.track_carrier(
        spark, root, "maersk", fake_transport, raw_target=str(tmp_path / "raw"),
        documents_target=str(tmp_path / "docs"), tasks=2, pause_ms=(0, 0),
    )
    raw = spark.read.parquet(str(tmp_path / "raw"))
    assert raw.count() == raw.select("container_number").distinct().count() > 0
    assert raw.where(F.col("carrier") != "maersk").count() == 0
    stored = read_documents(spark, str(tmp_path / "docs"))
    assert stored.count() == docs.count() == raw.where(F.col("status") == 200).count()
    assert os.path.isdir(tmp_path / "docs" / "maersk" / "containers")
