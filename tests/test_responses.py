"""Which tracking responses give usable documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from boxline.functions.responses import usable

# Response bodies made up for the test.
CASES = [
    ("maersk", None, None, "timeout", False),
    ("maersk", 200, '{"a":1}', None, True),
    ("maersk", 299, "not json", None, True),
    ("maersk", 204, "", None, True),
    ("maersk", 300, "{}", None, False),
    ("cosco", 200, '{"code":"200","data":{"content":{"notFound":""}}}', None, True),
    ("cosco", 500, '{"code":"200","data":{"content":{"notFound":""}}}', None, True),
    ("cosco", 200, '{"code":"200","data":{"content":{"notFound":"CCLU0000002"}}}', None, False),
    ("cosco", 200, '{"code":"404"}', None, False),
    ("cosco", 200, '{"code":200,"data":{"content":{"notFound":""}}}', None, False),
    ("cosco", 200, '{"code":"200"}', None, False),
    ("cosco", 200, '{"code":"200","data":{"content":{"notFound":null}}}', None, False),
    ("cosco", 200, '{"Code":"200","data":{"content":{"notFound":""}}}', None, False),
    ("cmacgm", 200, '{"coscoCntrRecordList":[]}', None, True),
    ("cmacgm", 404, '{"coscoCntrRecordList":null}', None, True),
    ("cmacgm", 200, '{"x":{"coscoCntrRecordList":[]}}', None, False),
    ("cmacgm", 200, '{"coscorecordlist":[]}', None, False),
    ("cmacgm", 200, "not json", None, False),
    ("cmacgm", 200, "[1,2]", None, False),
    ("cmacgm", 200, None, None, False),
    ("cmacgm", 200, "{'coscoCntrRecordList':[]}", None, False),
    ("cmacgm", 200, '{"coscoCntrRecordList":"a\tb"}', None, False),
    ("cmacgm", 200, '{"coscoCntrRecordList":[]}<html>', None, False),
    ("cmacgm", 200, '{"coscoCntrRecordList":[]}{"a":1}', None, False),
    ("cmacgm", 200, '{"coscoCntrRecordList":[]},{"a":1}', None, False),
    ("cmacgm", 200, '{"coscoCntrRecordList":[]}],[{}', None, False),
    ("cmacgm", 200, '{"coscoCntrRecordList":[1,', None, False),
    ("cmacgm", 200, ' {"coscoCntrRecordList":1,"a":{},"coscoCntrRecordList":null} ', None, True),
    ("cosco", 200, '{"code":"200","data":{"content":{"notFound":""}}}<html>', None, False),
    ("cosco", 200, '{"code":"200","data":{"content":{"notFound":""}}} {}', None, False),
    ("cosco", 200, '{"code":"200","data":{"content":{"notFound":""}}', None, False),
    ("cosco", 200, '{"x":1,"x":{"a":1,"a":2},"code":"404","code":"200","data":{"content":{"notFound":"","z":1,"z":2}}}', None, True),
    ("cosco", 200, '{"code":"200","code":200,"data":{"content":{"notFound":""}}}', None, False),
    ("cosco", 200, '{"code":"200","data":{"content":{"notFound":""}},"data":null}', None, False),
    ("cosco", 200, '{"code":"200","data":[{"content":{"notFound":""}}]}', None, False),
    ("oceanix", 200, "{}", None, False),
]


def test_usable_cases(spark):
    df = spark.createDataFrame([c[:4] for c in CASES], "carrier string, status int, body string, error string")
    got = [r.u for r in df.select(usable(F.col("carrier"), F.col("status"), F.col("body"), F.col("error")).alias("u")).collect()]
    assert got == [c[4] for c in CASES]


def test_lookup_latency_against_exact_values(spark):
    import datetime as dt

    from boxline.operators.tracking import lookup_latency

    day = dt.datetime(2026, 9, 1, 23, 30)
    # Made-up lookups: one copy, one time-out, one failure, two days.
    rows = [(1, "maersk", 100, None, day), (1, "maersk", 100, None, day), (2, "maersk", 300, None, day),
            (3, "maersk", 50000, "timeout", day), (4, "maersk", 200, None, day + dt.timedelta(hours=1)),
            (5, "cosco", 10, None, day)]
    df = spark.createDataFrame(rows, "response_id bigint, carrier string, elapsed_ms int, error string, fetched_at timestamp")
    got = {(r.carrier, str(r.day)): r for r in lookup_latency(df).collect()}
    first = got[("maersk", "2026-09-01")]
    assert (first.lookups, first.timeouts, first.failed, first.median_ms, first.max_ms) == (3, 1, 1, 300, 50000)
    assert got[("maersk", "2026-09-02")].lookups == 1 and got[("cosco", "2026-09-01")].median_ms == 10
