"""Waiting records are reported at once and completed when their answers arrive, in any order."""

from __future__ import annotations

import os

import duckdb
import pytest

from boxline.streaming import answer_stream
from tests.rows import data_root, diff, duck

WAITS = """
WITH records AS (
  SELECT DISTINCT feed_partition, feed_offset, published_at,
         CASE WHEN key LIKE 'maersk%' THEN 'maersk' WHEN key LIKE 'cosco%' THEN 'cosco' WHEN key LIKE 'cmacgm%' THEN 'cmacgm' END AS route
  FROM feed WHERE topic = 'vendors'),
answers AS (
  SELECT DISTINCT l.feed_partition, l.feed_offset, r.response_id, r.fetched_at, d.response_id IS NOT NULL AS usable
  FROM lookups l JOIN tracking_responses r USING (response_id) LEFT JOIN documents d USING (response_id)),
first AS (SELECT feed_partition, feed_offset, min(fetched_at) FILTER (usable) AS answered_at FROM answers GROUP BY ALL)
SELECT r.feed_partition, r.feed_offset, r.route, r.published_at, any_value(f.answered_at) AS answered_at,
       count(a.response_id) FILTER (f.answered_at IS NULL OR a.fetched_at <= f.answered_at) AS attempts
FROM records r LEFT JOIN first f USING (feed_partition, feed_offset) LEFT JOIN answers a USING (feed_partition, feed_offset)
WHERE route IS NOT NULL GROUP BY ALL
"""


def split(source: str, folder, name: str, order: str, pieces: int) -> list[str]:
    """Cut a table into files that hold every ``pieces``-th row each."""
    paths = []
    for i in range(pieces):
        paths.append(str(folder / f"{name}-{i}.parquet"))
        duckdb.execute(f"COPY (SELECT * FROM read_parquet('{source}') WHERE coalesce({order}, 0) % {pieces} = {i}) TO '{paths[-1]}' (FORMAT parquet)")
    return paths


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_answers_that_arrive_later_complete_their_records(spark, tmp_path, sf):
    from boxline.plans import tracking

    root = data_root(sf)
    staging, landing = tmp_path / "staging", tmp_path / "landing"
    staging.mkdir(), landing.mkdir()
    feed = split(f"{root}/feed.parquet", staging, "feed", "feed_offset", 2)
    answers = split(f"{root}/tracking_responses.parquet", staging, "tracking_responses", "response_id", 2)
    causes = split(f"{root}/feed_lookups.parquet", staging, "feed_lookups", "response_id", 2)
    now, waiting = {"availableNow": True}, []
    # Causes before their answers and after them, records before and after both; then everything once more.
    for step, files in enumerate([[feed[0], causes[0]], [answers[0], answers[1]], [feed[1], causes[1]], [feed[0], answers[0], causes[1]]]):
        for file in files:
            os.link(file, landing / f"{os.path.basename(file)[:-8]}-{step}.parquet")
        answer_stream.start_answers(spark, str(landing), f"{tmp_path}/answers", f"{tmp_path}/ck1", now).awaitTermination()
        answer_stream.start_answer_waits(spark, str(landing), f"{tmp_path}/answers", f"{tmp_path}/waits", f"{tmp_path}/ck2", trigger=now).awaitTermination()
        waiting.append(answer_stream.read_answer_waits(spark, f"{tmp_path}/waits").where("answered_at is null").count())
    assert waiting[1] < waiting[0]

    con = duck(root)
    con.execute(f"CREATE VIEW lookups AS SELECT * FROM read_parquet('{root}/feed_lookups.parquet')")
    con.register("documents", tracking.extract_documents(spark, root).select("response_id").toArrow())
    found = answer_stream.read_answer_waits(spark, f"{tmp_path}/waits")
    assert diff(found, con, WAITS) is None
