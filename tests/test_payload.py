"""Decoding and encoding request payloads."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boxline.functions import payload
from boxline.functions.payload import decode_payload, decode_request, encode_request

DEFAULTS = ("", "", "", 0, 0, 0, "")

# Request payloads made up for the test, including deliberately malformed ones.
CASES = [
    ('{"id":"s1","type":"Supply","vendor":"v","from":0,"to":100,"teu":10,"constrains":"dry"}',
     ("s1", "Supply", "v", 0, 100, 10, "dry")),
    ("{}", DEFAULTS),
    ('{"constraints":"dry"}', DEFAULTS),  # unknown member
    ('{"TEU":4294967295}', ("", "", "", 0, 0, 4294967295, "")),
    ('{"teu":4294967296}', None),
    ('{"teu":-1}', None),
    ('{"teu":-0}', None),
    ('{"from":-0}', DEFAULTS),
    ('{"id":7}', None),
    ('{"teu":"5"}', None),
    ('{"teu":5.0}', None),
    ('{"teu":1e2}', None),
    ('{"teu":true}', None),
    ("{bad", None),
    ("{'id':'x'}", None),
    ("null", DEFAULTS),
    ("[]", None),
    ('"x"', None),
    ('{"id":"a"} trailing', None),
    ('{"id":"a","ID":"b"}', ("b", "", "", 0, 0, 0, "")),  # last matching member wins
    ('{"teu":5,"teu":null}', ("", "", "", 0, 0, 5, "")),  # null leaves the value
    ('  {\n "Type" : "Demand" }  ', ("", "Demand", "", 0, 0, 0, "")),
    ('{"from":9223372036854775808}', None),
    ('{"id":"\\u0000x"}', ("\u0000x", "", "", 0, 0, 0, "")),
    ('{"id":"\\ud800"}', ("\ufffd", "", "", 0, 0, 0, "")),
    ('{"teu":NaN}', None),
    ('{"note":{"deep":[1,2.5,"x"]},"teu":3}', ("", "", "", 0, 0, 3, "")),
    (None, None),
]


def test_decode_cases():
    for text, want in CASES:
        assert decode_request(text) == want, text


def test_decode_in_spark(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "p string")
    got = df.select(decode_payload(F.col("p")).alias("d")).collect()
    for (text, want), row in zip(CASES, got):
        d = row.d
        if want is None:
            assert d.ok is False, text
        else:
            assert d.ok and (d.id, d.type, d.vendor, d.from_date, d.to_date, d.teu, d.constraints) == want, text


def test_only_unusual_payloads_are_decoded_one_by_one(monkeypatch):
    """Payloads made up for the test: in the ledger's own form, or nearly."""
    form = '{{"id":"{}","type":"Supply","vendor":"é","from":{},"to":{},"teu":{},"constrains":""}}'
    usual = [form.format("a", -5, 0, 0), form.format("", 10**17, 7, 10**8)]
    unusual = [
        form.format("\\u0041", 1, 2, 3), form.format("\n", 1, 2, 3), form.format("a", "-0", 2, 3), form.format("a", "01", 2, 3),
        form.format("a", 1, 2, "-0"), form.format("a", 1, 2, 2**32), form.format("a", 2**63, 2, 3), form.format("a", 1, 2, 3) + "\n", None,
    ]
    seen = []
    monkeypatch.setattr(payload, "decode_request", lambda text, decoder: seen.append(text) or decode_request(text, decoder))
    got = payload.decode_batch(pa.array([None, *usual, *unusual]).slice(1)).to_pylist()
    assert seen == unusual
    want = [decode_request(text) for text in usual + unusual]
    assert [tuple(row.values()) for row in got] == [(True, *w) if w else (False, *[None] * 7) for w in want]


text = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(text, text, text, st.integers(-(2**63), 2**63 - 1), st.integers(-(2**63), 2**63 - 1),
                          st.integers(0, 2**32 - 1), text), min_size=1, max_size=8))
def test_encode_then_decode_round_trips(spark, rows):
    df = spark.createDataFrame(rows, "id string, type string, vendor string, f bigint, t bigint, q bigint, c string")
    out = df.select(encode_request(*[F.col(c) for c in df.columns]).alias("j")).collect()
    for row, enc in zip(rows, out):
        assert decode_request(enc.j) == row
        assert "<" not in enc.j and ">" not in enc.j and "&" not in enc.j
        assert "\u2028" not in enc.j and "\u2029" not in enc.j


def test_encoding_matches_ledger_format(spark):
    df = spark.createDataFrame([("a<b", "Supply", "A&B ü\n\t\x01\x7f", 1, -2, 3, 'q"\\')],
                               "id string, type string, vendor string, f bigint, t bigint, q bigint, c string")
    j = df.select(encode_request(*[F.col(c) for c in df.columns]).alias("j")).first().j
    assert j == ('{"id":"a\\u003cb","type":"Supply","vendor":"A\\u0026B ü\\n\\t\\u0001\x7f",'
                 '"from":1,"to":-2,"teu":3,"constrains":"q\\"\\\\"}')
