"""Decode and encode ledger request payloads.

A request travels as a JSON object with the members ``id``, ``type``,
``vendor``, ``from``, ``to``, ``teu`` and ``constrains`` (the ledger's own
spelling of "constraints").  The ledger decodes payloads strictly:

* member names match fields ignoring case; unknown members are ignored;
  when several members match one field, the last one wins;
* an absent or null member leaves the field's default (empty string or 0),
  and a bare ``null`` payload is accepted with every default;
* invalid JSON, text after the value, non-object values, wrong JSON types,
  fractions, exponents and out-of-range numbers make the payload malformed;
  ``from``/``to`` are signed 64-bit, ``teu`` is 0..4294967295.

Spark's JSON and variant parsers cannot reproduce this (they drop member
order, reject or silently coerce repeated and mistyped members), so decoding
is a small helper run on Arrow batches: one regular expression reads payloads in
the ledger's own compact form, and a per-row decoder all others.  Encoding is
plain column expressions.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wire names of the request members, in the order the ledger writes them.
MEMBERS = ("id", "type", "vendor", "from", "to", "teu", "constrains")
STRING_MEMBERS = frozenset({"id", "type", "vendor", "constrains"})
INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1
UINT32_MAX = 2**32 - 1

DECODED = T.StructType(
    [
        T.StructField("ok", T.BooleanType()),
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("from_date", T.LongType()),
        T.StructField("to_date", T.LongType()),
        T.StructField("teu", T.LongType()),
        T.StructField("constraints", T.StringType()),
    ]
)

# Letters outside ASCII that fold to an ASCII letter under simple case
# folding: LATIN SMALL LETTER LONG S -> s, KELVIN SIGN -> k.
_FOLD = {0x17F: "s", 0x212A: "k"}
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class _Malformed(Exception):
    pass


class _Object(list):
    """A JSON object as its (name, value) members, in order, repeats kept."""


class _Number:
    __slots__ = ("text", "integral")

    def __init__(self, text: str, integral: bool):
        self.text = text
        self.integral = integral


def _reject_constant(name: str):
    raise _Malformed(name)


def make_decoder() -> json.JSONDecoder:
    """A JSON decoder that keeps members in order, repeats included.

    Numbers are parsed by the C scanner: integers become ``int`` and
    anything with a fraction or exponent becomes ``float``.  Built per batch
    on the executor: the scanner it wraps cannot be pickled.
    """
    return json.JSONDecoder(object_pairs_hook=_Object, parse_constant=_reject_constant, strict=True)


def _make_text_decoder() -> json.JSONDecoder:
    # Keeps each number's text, to tell "-0" from "0".
    return json.JSONDecoder(
        object_pairs_hook=_Object,
        parse_int=lambda s: _Number(s, True),
        parse_float=lambda s: _Number(s, False),
        parse_constant=_reject_constant,
        strict=True,
    )


_FIELD_OF: dict[str, str | None] = {}


def _member_field(name: str) -> str | None:
    """The field a member name selects, ignoring case; memoised per name."""
    try:
        return _FIELD_OF[name]
    except KeyError:
        pass
    folded = name.translate(_FOLD).lower()
    field = folded if folded in MEMBERS else None
    if len(_FIELD_OF) < 4096:
        _FIELD_OF[name] = field
    return field


def _clean(s: str) -> str:
    # An escaped lone surrogate decodes to U+FFFD, as the ledger's decoder does.
    return _LONE_SURROGATE.sub("\ufffd", s) if _LONE_SURROGATE.search(s) else s


def decode_request(text: str | None, decoder: json.JSONDecoder | None = None) -> tuple | None:
    """Decode one payload; None when it is malformed.

    Returns ``(id, type, vendor, from, to, teu, constrains)``.
    """
    if text is None:
        return None
    try:
        value = (decoder or make_decoder()).decode(text)
    except (ValueError, _Malformed, RecursionError):
        return None
    got = _fields(value, "\\u" in text)
    if got is _NEGATIVE_ZERO:
        # A teu written "-0" is not an unsigned integer; only the number's
        # text shows it, so decode this payload again keeping the text.
        try:
            got = _fields(_make_text_decoder().decode(text), "\\u" in text)
        except (ValueError, _Malformed, RecursionError):
            return None
    return got


_NEGATIVE_ZERO = object()


def _fields(value, escaped: bool):
    fields = {"id": "", "type": "", "vendor": "", "from": 0, "to": 0, "teu": 0, "constrains": ""}
    if value is None:
        return tuple(fields[m] for m in MEMBERS)
    if not isinstance(value, _Object):
        return None
    for name, member in value:
        field = _member_field(name)
        if field is None or member is None:
            continue
        if field in STRING_MEMBERS:
            if not isinstance(member, str):
                return None
            fields[field] = _clean(member) if escaped else member
            continue
        if isinstance(member, _Number):
            if not member.integral or (field == "teu" and member.text.startswith("-")):
                return None
            n = int(member.text)
        elif type(member) is int:
            n = member
            if field == "teu" and n == 0:
                return _NEGATIVE_ZERO
        else:
            return None
        if field == "teu":
            if n < 0 or n > UINT32_MAX:
                return None
        elif n < INT64_MIN or n > INT64_MAX:
            return None
        fields[field] = n
    return tuple(fields[m] for m in MEMBERS)


def _text(name: str) -> str:
    return rf'"(?P<{name}>[^"\\\x00-\x1f]*)"'


def _number(name: str) -> str:
    return rf"(?P<{name}>0|-?[1-9][0-9]{{0,17}})"


# The ledger's own compact form without escapes.  Whatever it does not match,
# valid or not, goes through ``decode_request``.
_COMPACT = (
    rf'^\{{"id":{_text("id")},"type":{_text("type")},"vendor":{_text("vendor")}'
    rf',"from":{_number("from_date")},"to":{_number("to_date")}'
    rf',"teu":(?P<teu>0|[1-9][0-9]{{0,8}}),"constrains":{_text("constraints")}\}}$'
)


def decode_batch(payloads: pa.Array) -> pa.Array:
    """One ``DECODED`` struct per payload; most take one regular expression, the rest the decoder."""
    compact = pc.extract_regex(payloads, _COMPACT)
    rest = pc.is_null(compact)
    decoder = make_decoder()
    decoded = [decode_request(text, decoder) for text in payloads.filter(rest).to_pylist()]
    ok = pa.array([got is not None for got in decoded], pa.bool_())
    columns = [pc.replace_with_mask(pa.repeat(True, len(payloads)), rest, ok)]
    for k, field in enumerate(DECODED.fields[1:]):
        kind = pa.int64() if field.dataType == T.LongType() else pa.string()
        values = pa.array([got and got[k] for got in decoded], kind)
        columns.append(pc.replace_with_mask(pc.struct_field(compact, field.name).cast(kind), rest, values))
    return pa.StructArray.from_arrays(columns, DECODED.names)


@F.arrow_udf(DECODED)
def _decode_payload(payloads: pa.Array) -> pa.Array:
    return decode_batch(payloads)


# Declared non-deterministic only so that the optimizer never copies the call
# into a filter pushed below it: the decode then runs once per row.
decode_payload = _decode_payload.asNondeterministic()
decode_payload.__doc__ = "Arrow-batched decoder: one struct per payload, ``ok`` false if malformed."


# Characters a standard JSON encoder escapes inside strings, besides the
# quote and backslash: control characters, the HTML-sensitive <, > and &,
# and the line/paragraph separators U+2028 and U+2029.
_SHORT_ESCAPES = {"\n": "\\n", "\r": "\\r", "\t": "\\t"}
_HTML_ESCAPES = {"<": "\\u003c", ">": "\\u003e", "&": "\\u0026"}
_SEPARATOR_ESCAPES = {"\u2028": "\\u2028", "\u2029": "\\u2029"}
_NEEDS_ESCAPE = '[\\x00-\\x1f"\\\\<>&\\u2028\\u2029]'


def _control_escape(code: int) -> str:
    return "\\u%04x" % code


def json_string(col: Column) -> Column:
    """The JSON text of a string column as the ledger writes it, quotes included."""
    escaped = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit('"'), F.lit('\\"'))
    for code in range(0x20):
        ch = chr(code)
        rep = _SHORT_ESCAPES.get(ch, _control_escape(code))
        escaped = F.replace(escaped, F.lit(ch), F.lit(rep))
    for ch, rep in {**_HTML_ESCAPES, **_SEPARATOR_ESCAPES}.items():
        escaped = F.replace(escaped, F.lit(ch), F.lit(rep))
    body = F.when(col.rlike(_NEEDS_ESCAPE), escaped).otherwise(col)
    return F.concat(F.lit('"'), body, F.lit('"'))


def encode_request(
    id_: Column,
    type_: Column,
    vendor: Column,
    from_date: Column,
    to_date: Column,
    teu: Column,
    constraints: Column,
) -> Column:
    """Compact JSON of a request, members in the ledger's fixed order."""
    return F.concat(
        F.lit('{"id":'),
        json_string(id_),
        F.lit(',"type":'),
        json_string(type_),
        F.lit(',"vendor":'),
        json_string(vendor),
        F.lit(',"from":'),
        from_date.cast("string"),
        F.lit(',"to":'),
        to_date.cast("string"),
        F.lit(',"teu":'),
        teu.cast("string"),
        F.lit(',"constrains":'),
        json_string(constraints),
        F.lit("}"),
    )
