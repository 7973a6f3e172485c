"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda of an array function, an expression from outside would be
    computed again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def cut_array(items: Column, ends: Column, separator: str) -> Column:
    """Join runs of ``items``; ``ends`` holds how many items lie before the end of each run, ascending."""
    bounds = F.array_distinct(F.concat(F.array(F.lit(0)), ends, F.array(F.size(items))))
    runs = let(bounds, lambda b: F.arrays_zip(F.slice(b, F.lit(1), F.size(b) - 1).alias("start"), F.slice(b, F.lit(2), F.size(b) - 1).alias("end")))
    return F.transform(runs, lambda r: F.array_join(F.slice(items, r["start"] + 1, r["end"] - r["start"]), separator))


#: Bits of a filter of hashes: 16 MB at most, however many hashes it holds.
FILTER_BITS = 1 << 27


def hash_filter(hashes: DataFrame) -> DataFrame:
    """Set a bit for each value of the single BIGINT column of ``hashes``; see ``maybe_among``.

    The filter has 4,096 rows of 4 KB at most, hence is safe to broadcast.
    """
    marks = hashes.select(_mark(F.col(hashes.columns[0])).alias("mark")).select("mark", F.bitmap_bucket_number("mark").alias("bucket"))
    # Each row of the filter is built in one task from marks; tasks never exchange half-filled rows.
    return marks.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))


def maybe_among(rows: DataFrame, hash_: Column, known: DataFrame, name: str) -> DataFrame:
    """Add ``name``: false only for rows whose hash the filter ``known`` does not hold, true for all others and a few by chance."""
    tried = rows.withColumn("filter_mark", _mark(hash_)).join(
        F.broadcast(known.toDF("filter_bucket", "filter_bits")), F.bitmap_bucket_number("filter_mark") == F.col("filter_bucket"), "left"
    )
    octet = "cast(conv(hex(substring(filter_bits, cast(bitmap_bit_position(filter_mark) div 8 as int) + 1, 1)), 16, 10) as int)"
    bit = F.expr(f"coalesce(shiftright({octet}, cast(bitmap_bit_position(filter_mark) % 8 as int)) & 1, 0) = 1")
    return tried.withColumn(name, bit).drop("filter_mark", "filter_bucket", "filter_bits")


def _mark(hash_: Column) -> Column:
    return F.pmod(hash_, F.lit(FILTER_BITS)) + 1
