"""Enumerate and generate container numbers per carrier prefix.

Candidates pair every ``n`` in ``[1, boundary)`` with every chosen prefix and
write ``n`` as seven digits, the last of which is part of ``n``.  Valid
numbers are generated arithmetically: one candidate in each run of ten
passes, so the job enumerates six-digit serials, computes the one check digit
that fits each, and keeps ``1 <= serial * 10 + digit < boundary``.  That is
ten times fewer rows than generate-then-filter and needs no string parsing.

Both jobs pair a generated range, which Spark splits over all cores, with the
prefixes.  These are a small dimension and are broadcast once counted; with more
than ``BROADCAST_PREFIXES`` Spark chooses how to pair them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxline.functions import iso6346
from boxline.util import bounded_broadcast

MAX_BOUNDARY = 10_000_000
DEFAULT_BOUNDARY = 200
#: Prefixes sent to every task at most.
BROADCAST_PREFIXES = 100_000


def _check_boundary(boundary: int) -> None:
    if boundary > MAX_BOUNDARY:
        raise ValueError(
            f"boundary {boundary} is above the largest allowed, {MAX_BOUNDARY}"
        )


def _chosen(carriers: DataFrame, carrier_codes: list[str] | None) -> DataFrame:
    """The (carrier, prefix, prefix_pos) rows of the chosen carriers; codes compare exactly."""
    rows = carriers.select("carrier", "prefix", "prefix_pos")
    return rows if carrier_codes is None else rows.where(F.col("carrier").isin(list(carrier_codes)))


def _format_number(prefix: Column, n: Column) -> Column:
    return F.concat(prefix, F.lpad(n.cast("string"), 7, "0"))


def _expand(prefixes: DataFrame, start: int, end: int) -> DataFrame:
    """Each row of ``prefixes`` with every ``n`` from ``start`` up to, not including, ``end``."""
    numbers = prefixes.sparkSession.range(start, max(start, end)).toDF("n")
    return numbers.crossJoin(bounded_broadcast(prefixes, BROADCAST_PREFIXES)).select(*prefixes.columns, "n")


def container_candidates(
    carriers: DataFrame,
    boundary: int = DEFAULT_BOUNDARY,
    carrier_codes: list[str] | None = None,
) -> DataFrame:
    """Every candidate number ``prefix + %07d(n)`` for ``1 <= n < boundary``."""
    _check_boundary(boundary)
    out = _expand(_chosen(carriers, carrier_codes), 1, boundary)
    return out.withColumn("container_number", _format_number(F.col("prefix"), F.col("n")))


def generate_containers(
    carriers: DataFrame,
    boundary: int = DEFAULT_BOUNDARY,
    carrier_codes: list[str] | None = None,
) -> DataFrame:
    """All candidates whose check digit is right, computed without filtering.

    Prefixes that are not four characters long (so the serial digits do not
    sit at positions 5-10) fall back to generating candidates and keeping
    the valid ones; the result is the same either way.
    """
    _check_boundary(boundary)
    prefixes = _chosen(carriers, carrier_codes)
    cols = ["carrier", "prefix", "prefix_pos", "n", "container_number"]
    four = prefixes.where(F.length("prefix") == 4).withColumn("weight", iso6346.weighted_sum(F.col("prefix"), 0, 4))
    serials = (boundary - 1) // 10 + 1 if boundary > 1 else 0
    s = _expand(four, 0, serials).withColumnRenamed("n", "serial")
    # The prefix's weighted sum (positions 0-3) is known per prefix; add the
    # six serial digits (positions 4-9), whose values are the digits.
    total = F.col("weight")
    for j in range(6):
        digit = F.expr(f"serial div {10 ** (5 - j)}") % 10
        total = total + digit * F.lit(iso6346.WEIGHTS[4 + j])
    s = s.withColumn("n", F.col("serial") * 10 + iso6346.check_value(total))
    # A negative check value (a prefix of unknown characters) fits no digit.
    s = s.where((F.col("n") >= F.col("serial") * 10) & (F.col("n") >= 1) & (F.col("n") < boundary))
    computed = s.withColumn("container_number", _format_number(F.col("prefix"), F.col("n"))).select(*cols)
    other = _expand(prefixes.where(F.length("prefix") != 4), 1, boundary)
    tried = other.withColumn("container_number", _format_number(F.col("prefix"), F.col("n")))
    return computed.unionByName(tried.where(iso6346.is_valid(F.col("container_number"))).select(*cols))
