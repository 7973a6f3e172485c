"""Which tracking responses hold a usable document, per carrier.

* maersk: any 2xx HTTP status; the body is kept unparsed (even non-JSON
  text or the empty body of a 204).
* cosco: whatever the HTTP status, the body is a JSON object whose
  top-level ``code`` is the JSON string "200" (the number 200 does not
  count) and whose ``data.content.notFound`` is the empty JSON string.
* cmacgm: whatever the HTTP status, the body is a JSON object with a
  top-level member named exactly ``coscoCntrRecordList``, whatever its
  value (null and empty lists count).

A lookup that failed (``error`` set) is never usable, and neither is a body
that is not one complete JSON object: single-quoted or cut text, raw control
characters in strings, or anything after the object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CARRIERS = ("maersk", "cosco", "cmacgm")
CMACGM_MEMBER = "coscoCntrRecordList"


def _is_json_string(member: Column, expected: str) -> Column:
    return (F.schema_of_variant(member) == F.lit("STRING")) & (member.cast("string") == F.lit(expected))


def maersk_usable(status: Column) -> Column:
    return status.between(200, 299)


def json_members(body: Column) -> Column:
    """The top-level members of a body that is one complete JSON object, else null.

    The body is read as the first of two elements.  The second, named by the
    body's own digest, is only reached when nothing is missing or left over;
    repeated members are accepted.
    """
    end = F.sha2(body, 256)
    options = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
    both = F.from_json(F.concat(F.lit("["), body, F.lit(',{"'), end, F.lit('":"end"}]')), "array<map<string,string>>", options)
    whole = (F.size(both) == 2) & (F.try_element_at(F.get(both, F.lit(1)), end) == F.lit("end"))
    return F.when(whole, F.get(both, F.lit(0)))


def read_members(text: Column, members: str) -> Column:
    """The named members of a JSON object, typed as declared; of repeated ones the last counts."""
    return F.from_json(text, members, {"allowSingleQuotes": "false"})


def cosco_usable(body: Column) -> Column:
    # Only the two members become variants: a variant of the whole body could not hold repeated members.
    read = read_members(body, "code variant, data struct<content: struct<notFound: variant>>")
    return (
        _is_json_string(read["code"], "200")
        & _is_json_string(read["data"]["content"]["notFound"], "")
        & json_members(body).isNotNull()
    )


def cmacgm_usable(body: Column) -> Column:
    return F.map_contains_key(json_members(body), F.lit(CMACGM_MEMBER))


def usable(carrier: Column, status: Column, body: Column, error: Column) -> Column:
    """True when the lookup produced a document for its carrier's collection."""
    expr = (
        F.when(carrier == F.lit("maersk"), maersk_usable(status))
        .when(carrier == F.lit("cosco"), cosco_usable(body))
        .when(carrier == F.lit("cmacgm"), cmacgm_usable(body))
        .otherwise(F.lit(False))
    )
    return error.isNull() & F.coalesce(expr, F.lit(False))
